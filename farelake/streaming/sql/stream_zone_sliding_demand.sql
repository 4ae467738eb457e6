SELECT PULocationID, time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(back) AS window_start,
    count(*) AS messages, sum(fare) AS total_fare
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM accepted_messages)
WHERE PULocationID IS NOT NULL
GROUP BY ALL
