SELECT vendor, count(*) FILTER (is_first) AS counted, count(*) FILTER (NOT is_first) AS dropped,
    coalesce(sum(fare) FILTER (is_first), 0) AS total_fare
FROM (
    SELECT *,
        trip_id IS NULL OR msg_offset = min(msg_offset) OVER (PARTITION BY trip_id) AS is_first
    FROM accepted_messages
)
GROUP BY ALL
