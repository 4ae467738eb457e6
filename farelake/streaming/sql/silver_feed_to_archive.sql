WITH months AS (
    SELECT date_trunc('month', delivery_date)::DATE AS delivery_month,
        count(*) AS messages, sum(fare_amount) AS total_fare
    FROM silver GROUP BY ALL
)
SELECT delivery_month, messages, messages AS distinct_offsets,
    (sum(messages) OVER (ORDER BY delivery_month) - messages)::BIGINT AS first_offset,
    first_offset + messages - 1 AS last_offset,
    total_fare
FROM months
