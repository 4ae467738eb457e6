SELECT VendorID, delivery_month, count(*) AS trip_count,
    count(*) - count(gap) AS incomplete,
    count(*) FILTER (gap > 0.005) AS overstated,
    count(*) FILTER (gap < -0.005) AS understated,
    coalesce(sum(gap) FILTER (abs(gap) > 0.005), 0) AS net_gap
FROM (
    SELECT *, total_amount - (fare_amount + extra + tip_amount + tolls_amount) AS difference,
        if(isnan(difference), NULL, difference) AS gap
    FROM clean_trips
)
GROUP BY ALL
