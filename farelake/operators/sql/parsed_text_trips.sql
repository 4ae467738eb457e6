WITH parsed AS (
    SELECT *,
        [coalesce(trim(raw), '') FOR raw IN [tpep_pickup_datetime, tpep_dropoff_datetime]] AS texts,
        len([text FOR text IN texts IF text IN ('', 'NaT')]) AS missing,
        [
            if(
                text SIMILAR TO '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?',
                try_cast(text AS TIMESTAMP),
                NULL
            )
            FOR text IN texts
        ] AS times
    FROM text_trips
)
SELECT *, times[1] AS pickup_at, times[2] AS dropoff_at,
    CASE
        WHEN missing + list_count(times) < 2 THEN 'invalid'
        WHEN missing > 0 THEN 'missing'
        ELSE 'ok'
    END AS status,
    date_diff('microsecond', pickup_at, dropoff_at) / 1e6 / 60 AS trip_duration_minutes
FROM parsed
