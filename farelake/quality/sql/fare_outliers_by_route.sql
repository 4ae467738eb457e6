WITH fares AS (
    SELECT trip_id, PULocationID, DOLocationID, round(fare_amount * 100)::BIGINT AS fare_cents
    FROM routed_trips
), quartiles AS (
    SELECT PULocationID, DOLocationID,
        list(fare_cents ORDER BY fare_cents)[(count(*) + 3) // 4] AS q1_cents,
        list(fare_cents ORDER BY fare_cents)[(3 * count(*) + 3) // 4] AS q3_cents
    FROM fares
    GROUP BY ALL
    HAVING count(*) >= 8
)
SELECT *, if(fare_cents > q3_cents, 'high', 'low') AS side
FROM fares JOIN quartiles USING (PULocationID, DOLocationID)
WHERE fare_cents > q3_cents + 3 * (q3_cents - q1_cents)
    OR fare_cents < q1_cents - 3 * (q3_cents - q1_cents)
