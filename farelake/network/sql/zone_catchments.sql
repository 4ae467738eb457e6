WITH RECURSIVE routes AS (
    SELECT PULocationID AS origin, DOLocationID AS destination, count(*) AS n
    FROM clean_trips
    WHERE PULocationID <> DOLocationID
    GROUP BY ALL
), main AS (
    SELECT origin AS location_id,
        first(destination ORDER BY n DESC, destination) AS main_destination
    FROM routes
    GROUP BY ALL
), links (near, far) AS (
    SELECT location_id, main_destination FROM main
    UNION
    SELECT main_destination, location_id FROM main
), reach (location_id, member) AS (
    SELECT zone, zone FROM (SELECT unnest([origin, destination]) AS zone FROM routes)
    UNION
    SELECT location_id, far FROM reach JOIN links ON near = member
)
SELECT location_id, main_destination, min(member) AS catchment_id, count(*) AS catchment_size
FROM reach LEFT JOIN main USING (location_id)
GROUP BY ALL
