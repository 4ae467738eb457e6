SELECT pickup_borough, dropoff_borough, count(VendorID) AS number_of_trips,
    avg(fare_amount) AS average_fare
FROM silver
WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
GROUP BY ALL
