WITH counts AS (
    SELECT measure, pickup_month, least(greatest(floor(scaled), 0), 20) AS bin, count(*) AS n
    FROM (
        SELECT pickup_month, unnest(['fare_amount', 'trip_distance', 'minutes']) AS measure,
            unnest([fare_amount / 5, trip_distance, minutes / 4]) AS scaled
        FROM clean_trips
    )
    GROUP BY ALL
), shares AS (
    SELECT *, (coalesce(n, 0) + 1) / (total + 21) AS share
    FROM (
        SELECT measure, pickup_month, sum(n)::BIGINT AS total, unnest(range(21)) AS bin
        FROM counts
        GROUP BY measure, pickup_month
    )
    LEFT JOIN counts USING (measure, pickup_month, bin)
)
SELECT p.measure, p.pickup_month, p.total AS trip_count, q.total AS previous_count,
    sum((p.share - q.share) * ln(p.share / q.share)) AS drift
FROM shares AS p
JOIN shares AS q
    ON q.measure = p.measure
    AND q.bin = p.bin
    AND q.pickup_month + INTERVAL 1 MONTH = p.pickup_month
GROUP BY ALL
