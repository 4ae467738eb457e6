SELECT trip.*,
    pickup.borough AS pickup_borough,
    pickup.zone AS pickup_zone,
    pickup.service_zone AS service_zone_x,
    dropoff.borough AS dropoff_borough,
    dropoff.zone AS dropoff_zone,
    dropoff.service_zone AS service_zone_y
FROM clean_trips AS trip
LEFT JOIN zone_lookup AS pickup ON PULocationID IS NOT DISTINCT FROM pickup.zone_id
LEFT JOIN zone_lookup AS dropoff ON DOLocationID IS NOT DISTINCT FROM dropoff.zone_id
