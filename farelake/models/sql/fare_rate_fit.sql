-- Each slope is that of the fare on what the other predictor leaves unexplained.
WITH partialled AS (
    SELECT VendorID, pickup_month, fare_amount AS fare, trip_distance AS miles, minutes,
        miles - regr_slope(miles, minutes) OVER tariff * minutes AS own_miles,
        minutes - regr_slope(minutes, miles) OVER tariff * miles AS own_minutes
    FROM clean_trips
    WHERE VendorID IS NOT NULL AND trip_distance > 0 AND minutes <= 180
    WINDOW tariff AS (PARTITION BY VendorID, pickup_month)
), slopes AS (
    SELECT VendorID, pickup_month, regr_slope(fare, own_miles) AS per_mile,
        regr_slope(fare, own_minutes) AS per_minute
    FROM partialled
    WHERE isfinite(own_miles) AND isfinite(own_minutes)
    GROUP BY ALL
    HAVING corr(miles, minutes) ** 2 < 1 - 1e-12
)
SELECT VendorID, pickup_month, count(*) AS trip_count,
    avg(fare - per_mile * miles - per_minute * minutes) AS base_fare, per_mile, per_minute,
    stddev_pop(fare - per_mile * miles - per_minute * minutes) AS rmse
FROM partialled LEFT JOIN slopes USING (VendorID, pickup_month)
GROUP BY ALL
HAVING count(*) >= 30
