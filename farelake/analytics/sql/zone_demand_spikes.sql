WITH counts AS (
    SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS pickups
    FROM clean_trips
    GROUP BY ALL
), looks_back AS (
    SELECT *, hour_start - to_days(unnest([7, 14, 21, 28])) AS earlier
    FROM counts
    WHERE PULocationID IS NOT NULL AND pickups >= 8
)
SELECT now.PULocationID, now.hour_start, now.pickups, avg(coalesce(past.pickups, 0)) AS baseline
FROM looks_back AS now
LEFT JOIN counts AS past ON past.PULocationID = now.PULocationID AND past.hour_start = now.earlier
WHERE now.earlier::DATE IN (SELECT hour_start::DATE FROM counts)
GROUP BY ALL
HAVING count(*) = 4 AND now.pickups > 3 * baseline
