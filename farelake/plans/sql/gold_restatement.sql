SELECT pickup_borough, dropoff_borough,
    count(VendorID) FILTER (NOT revised) AS trips_before,
    count(VendorID) FILTER (revised) AS trips_after,
    avg(fare_amount) FILTER (NOT revised) AS average_fare_before,
    avg(fare_amount) FILTER (revised) AS average_fare_after
FROM (
    SELECT pickup_borough, dropoff_borough, VendorID, fare_amount, false AS revised FROM silver
    UNION ALL
    SELECT pickup_borough, dropoff_borough, VendorID, fare_amount, true FROM revised_silver
)
WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
GROUP BY ALL
