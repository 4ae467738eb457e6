SELECT 'realtime_fare:vendor:' || VendorID AS key, sum(fare_amount) AS total_fare
FROM silver
WHERE VendorID <> 0
GROUP BY ALL
