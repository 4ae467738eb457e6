WITH batch AS (
    SELECT trip_id, count(*) AS n, sum(fare_amount) AS fares FROM clean_trips GROUP BY ALL
), live AS (
    SELECT trip_id, count(*) AS n, sum(fare) AS fares
    FROM accepted_messages
    WHERE trip_id IS NOT NULL
    GROUP BY ALL
)
SELECT trip_id, coalesce(batch.n, 0) AS batch_rows, coalesce(live.n, 0) AS messages,
    coalesce(batch.fares, 0) AS batch_fare, coalesce(live.fares, 0) AS stream_fare,
    CASE
        WHEN live.n IS NULL THEN 'not_streamed'
        WHEN batch.n IS NULL THEN 'not_in_batch'
        WHEN batch.n <> live.n THEN 'count_differs'
        WHEN abs(batch.fares - live.fares) > 0.005 THEN 'fare_differs'
        ELSE 'same'
    END AS status
FROM batch FULL JOIN live USING (trip_id)
