SELECT as_of_month, hour(tpep_pickup_datetime)::INTEGER AS hour_of_day,
    count(VendorID) AS total_trips, avg(fare_amount) AS average_fare,
    avg(minutes) AS average_duration_mins
FROM (SELECT DISTINCT delivery_month AS as_of_month FROM silver)
JOIN silver ON delivery_month <= as_of_month
GROUP BY ALL
