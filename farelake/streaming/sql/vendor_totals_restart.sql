SELECT 1 AS run_no, key, sum(fare) AS total_fare
FROM accepted_messages
WHERE coalesce(
    msg_offset < (SELECT min(msg_offset) FROM trip_events WHERE sent_at >= '2023-02-15'), true
)
GROUP BY key
UNION ALL
SELECT unnest([2, 3]), key, sum(fare) FROM accepted_messages GROUP BY key
