SELECT pickup_month, pickup_borough,
    row_number() OVER (
        borough ORDER BY trip_count DESC, pickup_zone, dropoff_zone
    )::INTEGER AS place,
    pickup_zone, dropoff_zone, trip_count, trip_count / sum(trip_count) OVER borough AS share
FROM (
    SELECT pickup_month, pickup_borough, pickup_zone, dropoff_zone, count(*) AS trip_count
    FROM silver
    WHERE pickup_borough IS NOT NULL AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
    GROUP BY ALL
)
WINDOW borough AS (PARTITION BY pickup_month, pickup_borough)
QUALIFY place <= 10
