SELECT sent_at::DATE AS sent_date, count(*) AS messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(DISTINCT payload) AS distinct_payloads,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM trip_events
GROUP BY ALL
