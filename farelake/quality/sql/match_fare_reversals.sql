WITH records AS (
    SELECT DISTINCT trip_id, fare_amount,
        (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID) AS ride
    FROM trips
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ride, fare_amount ORDER BY trip_id) AS turn
    FROM records
)
SELECT refund.trip_id AS reversal_id, charge.trip_id AS charge_id, -refund.fare_amount AS refunded
FROM numbered AS refund
LEFT JOIN numbered AS charge
    ON charge.ride IS NOT DISTINCT FROM refund.ride
    AND charge.fare_amount = -refund.fare_amount
    AND charge.turn = refund.turn
WHERE refund.fare_amount < 0
