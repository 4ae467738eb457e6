WITH marked AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY vendor ORDER BY sent_at) AS gap
    FROM accepted_messages
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY vendor ORDER BY sent_at) AS session
    FROM marked
)
SELECT vendor, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS messages,
    sum(fare) AS total_fare
FROM numbered
GROUP BY vendor, session
