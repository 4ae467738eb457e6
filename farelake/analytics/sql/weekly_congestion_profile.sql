WITH used AS (
    SELECT * FROM clean_trips WHERE trip_distance > 0 AND PULocationID IS NOT NULL
), hours AS (
    SELECT PULocationID, isodow(tpep_pickup_datetime)::INTEGER AS weekday,
        hour(tpep_pickup_datetime)::INTEGER AS hour_of_day, count(*) AS trip_count,
        sum(trip_distance) / sum(minutes / 60) AS speed_mph
    FROM used
    GROUP BY ALL
), nights AS (
    SELECT PULocationID, sum(trip_distance) / sum(minutes / 60) AS night_speed_mph
    FROM used
    WHERE time_of_day = 'Night'
    GROUP BY ALL
)
SELECT *, night_speed_mph / speed_mph AS slowdown FROM hours LEFT JOIN nights USING (PULocationID)
