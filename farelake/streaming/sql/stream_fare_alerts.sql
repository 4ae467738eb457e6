SELECT msg_offset, PULocationID, fare_cents, avg(fare_cents) OVER history AS recent_mean_cents
FROM (SELECT *, round(fare * 100)::BIGINT AS fare_cents FROM accepted_messages)
WHERE PULocationID IS NOT NULL
WINDOW history AS (
    PARTITION BY PULocationID ORDER BY msg_offset ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER history >= 5 AND fare_cents > 4 * recent_mean_cents
