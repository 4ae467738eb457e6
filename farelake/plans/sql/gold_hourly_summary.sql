SELECT hour(tpep_pickup_datetime)::INTEGER AS hour_of_day, count(VendorID) AS total_trips,
    avg(fare_amount) AS average_fare, avg(minutes) AS average_duration_mins
FROM silver
GROUP BY ALL
