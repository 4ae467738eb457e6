SELECT PULocationID, DOLocationID, count(*) AS trip_count,
    count(*) FILTER (has_partner) AS shareable,
    coalesce(sum(trip_distance) FILTER (has_partner), 0) AS shareable_miles
FROM (
    SELECT *, EXISTS (
        SELECT 1
        FROM routed_trips AS other
        WHERE other.PULocationID = trip.PULocationID
            AND other.DOLocationID = trip.DOLocationID
            AND other.trip_id <> trip.trip_id
            AND other.tpep_pickup_datetime >= trip.tpep_pickup_datetime - INTERVAL 300 SECOND
            AND other.tpep_pickup_datetime <= trip.tpep_pickup_datetime + INTERVAL 300 SECOND
            AND other.passenger_count + trip.passenger_count <= 6
    ) AS has_partner
    FROM routed_trips AS trip
)
GROUP BY ALL
