WITH dated AS (
    SELECT *, coalesce(
        (SELECT max(edition_date) FROM zone_editions WHERE edition_date <= tpep_pickup_datetime),
        (SELECT min(edition_date) FROM zone_editions)
    ) AS edition
    FROM clean_trips
)
SELECT edition AS edition_date, pickup.borough AS pickup_borough,
    dropoff.borough AS dropoff_borough, count(VendorID) AS number_of_trips,
    avg(fare_amount) AS average_fare
FROM dated
JOIN edition_zones AS pickup
    ON pickup.edition_date = edition AND pickup.zone_id IS NOT DISTINCT FROM PULocationID
JOIN edition_zones AS dropoff
    ON dropoff.edition_date = edition AND dropoff.zone_id IS NOT DISTINCT FROM DOLocationID
WHERE pickup.borough IS NOT NULL AND dropoff.borough IS NOT NULL
GROUP BY ALL
