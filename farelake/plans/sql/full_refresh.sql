SELECT 'hourly_summary' AS summary, hour(tpep_pickup_datetime)::VARCHAR AS group_a, '' AS group_b,
    count(VendorID) AS trip_count, avg(fare_amount) AS average_fare,
    avg(minutes) AS average_duration_mins, NULL::DOUBLE AS average_tip_percentage
FROM silver
GROUP BY ALL
UNION ALL
SELECT 'borough_summary', pickup_borough, dropoff_borough, count(VendorID), avg(fare_amount),
    NULL, NULL
FROM silver
WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'payment_type_summary', payment_type_name, '', count(VendorID), NULL, NULL,
    avg(tip_percentage)
FROM silver
WHERE payment_type_name IS NOT NULL
GROUP BY ALL
