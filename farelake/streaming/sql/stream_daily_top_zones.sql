SELECT sent_date,
    row_number() OVER (
        PARTITION BY sent_date ORDER BY messages DESC, PULocationID
    )::INTEGER AS place,
    PULocationID, messages, total_fare
FROM (
    SELECT sent_at::DATE AS sent_date, PULocationID, count(*) AS messages, sum(fare) AS total_fare
    FROM accepted_messages
    WHERE PULocationID IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
