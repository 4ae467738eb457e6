SELECT *, count(*) OVER trip AS copies, min(delivery_date) OVER trip AS first_delivery
FROM trips
WINDOW trip AS (PARTITION BY trip_id)
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY delivery_date DESC, VendorID DESC, tpep_pickup_datetime DESC,
        tpep_dropoff_datetime DESC, passenger_count DESC, trip_distance DESC,
        store_and_fwd_flag DESC, PULocationID DESC, DOLocationID DESC, payment_type DESC,
        fare_amount DESC, extra DESC, tip_amount DESC, tolls_amount DESC, total_amount DESC
) = 1
