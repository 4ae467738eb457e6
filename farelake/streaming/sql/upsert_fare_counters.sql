WITH stored AS (
    SELECT *, if(
        counter_value SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)', try_cast(counter_value AS DOUBLE), NULL
    ) AS opening
    FROM fare_counters
), added AS (
    SELECT key AS counter_key, sum(fare) AS fares FROM accepted_messages GROUP BY ALL
)
SELECT counter_key,
    CASE
        WHEN counter_value IS NULL THEN 'inserted'
        WHEN fares IS NULL THEN 'untouched'
        WHEN opening IS NULL THEN 'refused'
        ELSE 'updated'
    END AS outcome,
    if(counter_value IS NULL, 0, opening) + coalesce(fares, 0) AS total
FROM stored FULL JOIN added USING (counter_key)
