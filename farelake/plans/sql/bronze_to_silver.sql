SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
    if(isnan(extra), NULL, extra) AS extra,
    if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
    if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
    if(isnan(total_amount), NULL, total_amount) AS total_amount,
    delivery_date,
    pickup_borough, pickup_zone, service_zone_x, dropoff_borough, dropoff_zone, service_zone_y,
    minutes AS trip_duration_minutes, speed AS average_speed_mph, tip_percentage, time_of_day
FROM silver
