-- The level at every pickup, dropoff and midnight before a dropoff.
WITH levels AS (
    SELECT VendorID, moment, sum(sum(change)) OVER (PARTITION BY VendorID ORDER BY moment) AS level
    FROM (
        SELECT VendorID, unnest([1, -1, 0]) AS change, unnest([
            tpep_pickup_datetime, tpep_dropoff_datetime, tpep_dropoff_datetime::DATE::TIMESTAMP
        ]) AS moment
        FROM clean_trips
    )
    GROUP BY VendorID, moment
)
SELECT VendorID, moment::DATE AS service_date, level::BIGINT AS peak_trips, moment AS peak_at
FROM levels
WHERE level > 0
QUALIFY row_number() OVER (PARTITION BY VendorID, service_date ORDER BY level DESC, moment) = 1
