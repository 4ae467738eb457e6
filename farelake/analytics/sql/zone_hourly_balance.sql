WITH counts AS (
    SELECT location_id, date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (is_pickup) AS picked, count(*) FILTER (NOT is_pickup) AS dropped
    FROM (
        SELECT unnest([PULocationID, DOLocationID]) AS location_id,
            unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment,
            unnest([true, false]) AS is_pickup
        FROM clean_trips
    )
    WHERE location_id IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT location_id, unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT location_id, hour_start::DATE::TIMESTAMP AS day FROM counts)
)
SELECT location_id, hour_start, coalesce(picked, 0) AS pickups, coalesce(dropped, 0) AS dropoffs,
    sum(dropoffs - pickups) OVER (
        PARTITION BY location_id, hour_start::DATE ORDER BY hour_start
    )::BIGINT AS running_balance
FROM grid LEFT JOIN counts USING (location_id, hour_start)
