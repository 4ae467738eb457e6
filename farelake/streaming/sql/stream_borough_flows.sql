SELECT pickup.borough AS pickup_borough, dropoff.borough AS dropoff_borough,
    count(*) AS number_of_trips, avg(fare) AS average_fare
FROM accepted_messages
JOIN zone_lookup AS pickup ON PULocationID IS NOT DISTINCT FROM pickup.zone_id
JOIN zone_lookup AS dropoff ON DOLocationID IS NOT DISTINCT FROM dropoff.zone_id
WHERE pickup.borough IS NOT NULL AND dropoff.borough IS NOT NULL
GROUP BY ALL
