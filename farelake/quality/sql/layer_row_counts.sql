WITH pickup_joined AS (
    SELECT judged_trips.*
    FROM judged_trips LEFT JOIN zones ON PULocationID IS NOT DISTINCT FROM LocationID
), joined AS (
    SELECT pickup_joined.*
    FROM pickup_joined LEFT JOIN zones ON DOLocationID IS NOT DISTINCT FROM LocationID
)
SELECT 'bronze' AS stage, count(*) AS row_count FROM trips
UNION ALL SELECT 'pickup_joined', count(*) FROM pickup_joined
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'rejected', count(*) FROM joined WHERE NOT is_clean
UNION ALL SELECT 'hourly_summary', count(VendorID) FROM silver
UNION ALL SELECT 'borough_summary', count(VendorID) FROM silver
    WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
UNION ALL SELECT 'payment_type_summary', count(VendorID) FROM silver
    WHERE payment_type BETWEEN 1 AND 6
