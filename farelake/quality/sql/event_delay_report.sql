WITH timed AS (
    SELECT *, date_diff('microsecond', dropoff_at, sent_at) / 1e6 AS delay,
        max(sent_at) OVER (ORDER BY msg_offset) AS newest
    FROM decoded_messages
)
SELECT vendor, sent_at::DATE AS sent_date, count(*) AS messages,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
    count(*) FILTER (delay > 3600) AS late,
    count(*) FILTER (sent_at + INTERVAL 600 SECOND < newest) AS out_of_order
FROM timed
WHERE status = 'accepted' AND delay IS NOT NULL
GROUP BY ALL
