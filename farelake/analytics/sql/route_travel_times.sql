SELECT PULocationID, DOLocationID, time_of_day, count(*) AS trip_count,
    avg(fare_amount) AS average_fare, quantile_cont(minutes, 0.5) AS median_minutes,
    quantile_cont(minutes, 0.95) AS p95_minutes
FROM routed_trips
GROUP BY ALL
