WITH current AS (
    SELECT * FROM latest_trips WHERE trip_id NOT IN (SELECT trip_id FROM trip_revisions)
    UNION ALL BY NAME
    SELECT * FROM winning_revisions WHERE NOT withdrawn
), uncancelled AS (
    -- A ride's first charges are cancelled, as many as it has refunds of the same amount.
    SELECT *
    FROM (
        SELECT *, (
            VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
        ) AS ride
        FROM current
    )
    QUALIFY row_number() OVER (PARTITION BY ride, fare_amount ORDER BY trip_id)
        > count(*) FILTER (fare_amount < 0) OVER (PARTITION BY ride, abs(fare_amount))
), staged AS (
    SELECT *,
        date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 / 60 AS minutes
    FROM (
        SELECT *, 1 AS stage FROM trips
        UNION ALL BY NAME SELECT *, 2 AS stage FROM latest_trips
        UNION ALL BY NAME SELECT *, 3 AS stage FROM current
        UNION ALL BY NAME SELECT *, 4 AS stage FROM uncancelled
    )
)
SELECT VendorID,
    sum(if(stage = 1, fare_amount, 0)) AS gross_fare,
    sum(if(stage = 2, fare_amount, 0)) AS after_repeats,
    sum(if(stage = 3, fare_amount, 0)) AS after_revisions,
    sum(if(stage = 4, fare_amount, 0)) AS net_fare
FROM staged
WHERE minutes > 0 AND minutes < 1440
    AND fare_amount > 0 AND NOT isnan(fare_amount)
    AND passenger_count BETWEEN 1 AND 6
    AND trip_distance / (minutes / 60) < 100
GROUP BY ALL
