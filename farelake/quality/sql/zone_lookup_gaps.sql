WITH used AS (
    SELECT 'pickup' AS trip_end, PULocationID AS location_id, count(*) AS trip_count
    FROM trips GROUP BY ALL
    UNION ALL
    SELECT 'dropoff', DOLocationID, count(*) FROM trips GROUP BY ALL
), listed AS (
    SELECT zone_id, count(*) AS n, max(borough) AS borough FROM zone_lookup GROUP BY ALL
)
SELECT trip_end, location_id,
    CASE
        WHEN n IS NULL THEN 'unmatched'
        WHEN n > 1 THEN 'repeated'
        ELSE 'no_borough'
    END AS problem,
    coalesce(n, 0) AS lookup_rows, trip_count
FROM used LEFT JOIN listed ON location_id IS NOT DISTINCT FROM zone_id
WHERE n > 1 OR borough IS NULL
