WITH waits AS (
    SELECT arrival.DOLocationID, arrival.tpep_dropoff_datetime AS dropoff_at,
        date_diff('microsecond', dropoff_at, departure.tpep_pickup_datetime) / 1e6 AS wait
    FROM clean_trips AS arrival
    ASOF LEFT JOIN clean_trips AS departure
        ON departure.VendorID = arrival.VendorID
        AND departure.PULocationID = arrival.DOLocationID
        AND arrival.tpep_dropoff_datetime < departure.tpep_pickup_datetime
    WHERE arrival.VendorID IS NOT NULL AND arrival.DOLocationID IS NOT NULL
)
SELECT DOLocationID, hour(dropoff_at)::INTEGER AS hour_of_day, count(*) AS dropoffs,
    count(*) FILTER (wait <= 3600) AS served,
    avg(wait) FILTER (wait <= 3600) AS average_wait_seconds
FROM waits
GROUP BY ALL
