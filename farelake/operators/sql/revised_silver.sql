SELECT trip_id, NULL::BIGINT AS revision_id, VendorID, tpep_pickup_datetime, fare_amount,
    pickup_borough, dropoff_borough
FROM silver
WHERE trip_id NOT IN (SELECT trip_id FROM trip_revisions)
UNION ALL
SELECT trip_id, revision_id, VendorID, tpep_pickup_datetime, fare_amount,
    pickup.borough, dropoff.borough
FROM (
    SELECT *,
        date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 / 60 AS minutes
    FROM winning_revisions
)
LEFT JOIN zone_lookup AS pickup ON PULocationID IS NOT DISTINCT FROM pickup.zone_id
LEFT JOIN zone_lookup AS dropoff ON DOLocationID IS NOT DISTINCT FROM dropoff.zone_id
WHERE NOT withdrawn
    AND minutes > 0 AND minutes < 1440
    AND fare_amount > 0 AND NOT isnan(fare_amount)
    AND passenger_count BETWEEN 1 AND 6
    AND trip_distance / (minutes / 60) < 100
