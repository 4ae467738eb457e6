SELECT trip_id, VendorID, pickup_at AS tpep_pickup_datetime, dropoff_at AS tpep_dropoff_datetime,
    passenger_count, trip_distance, PULocationID, DOLocationID, payment_type, fare_amount,
    if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
    pickup.borough AS pickup_borough,
    pickup.zone AS pickup_zone,
    pickup.service_zone AS service_zone_x,
    dropoff.borough AS dropoff_borough,
    dropoff.zone AS dropoff_zone,
    dropoff.service_zone AS service_zone_y,
    trip_duration_minutes,
    trip_distance / (trip_duration_minutes / 60) AS average_speed_mph,
    if(isnan(tip_amount), NULL, tip_amount / fare_amount * 100) AS tip_percentage,
    CASE
        WHEN hour(pickup_at) BETWEEN 5 AND 11 THEN 'Morning'
        WHEN hour(pickup_at) BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN hour(pickup_at) BETWEEN 17 AND 20 THEN 'Evening'
        ELSE 'Night'
    END AS time_of_day
FROM parsed_text_trips
LEFT JOIN zone_lookup AS pickup ON PULocationID IS NOT DISTINCT FROM pickup.zone_id
LEFT JOIN zone_lookup AS dropoff ON DOLocationID IS NOT DISTINCT FROM dropoff.zone_id
WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 1440
    AND fare_amount > 0 AND NOT isnan(fare_amount)
    AND passenger_count BETWEEN 1 AND 6
    AND average_speed_mph < 100
