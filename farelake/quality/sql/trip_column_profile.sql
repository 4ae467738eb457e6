WITH names AS (
    SELECT unnest([
        'passenger_count', 'trip_distance', 'fare_amount', 'extra', 'tip_amount', 'tolls_amount',
        'total_amount'
    ]) AS column_name
), cells AS (
    SELECT trip_id, column_name, raw, if(isnan(raw), NULL, raw) AS value
    FROM trips UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, tip_amount, tolls_amount, total_amount
    ))
)
SELECT column_name, count(trip_id) - count(raw) AS null_count,
    count(raw) - count(value) AS nan_count, count(value) AS value_count,
    count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY ALL
