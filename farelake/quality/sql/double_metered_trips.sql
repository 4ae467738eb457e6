WITH marked AS (
    SELECT *, tpep_pickup_datetime - lag(tpep_pickup_datetime) OVER (
        PARTITION BY VendorID, PULocationID, DOLocationID, trip_distance, fare_amount
        ORDER BY tpep_pickup_datetime
    ) AS gap
    FROM clean_trips
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECOND) OVER (
        PARTITION BY VendorID, PULocationID, DOLocationID, trip_distance, fare_amount
        ORDER BY tpep_pickup_datetime
    ) AS chain
    FROM marked
)
SELECT VendorID, PULocationID, DOLocationID, trip_distance, fare_amount,
    min(tpep_pickup_datetime) AS first_pickup, min(trip_id) AS first_trip_id,
    count(DISTINCT trip_id) AS trip_count
FROM numbered
GROUP BY VendorID, PULocationID, DOLocationID, trip_distance, fare_amount, chain
HAVING trip_count >= 2
