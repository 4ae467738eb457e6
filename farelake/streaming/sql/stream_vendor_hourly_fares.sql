SELECT vendor, date_trunc('hour', pickup_at) AS hour_start, count(*) AS messages,
    sum(fare) AS total_fare
FROM accepted_messages
WHERE pickup_at IS NOT NULL
GROUP BY ALL
