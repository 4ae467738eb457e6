-- Every raw trip with its features and the outcome of each cleaning rule.
SELECT *,
    coalesce(minutes > 0 AND minutes < 1440, false) AS good_duration,
    coalesce(fare_amount > 0 AND NOT isnan(fare_amount), false) AS good_fare,
    coalesce(passenger_count BETWEEN 1 AND 6, false) AS good_passengers,
    coalesce(speed < 100, false) AS good_speed,
    good_duration AND good_fare AND good_passengers AND good_speed AS is_clean
FROM (
    SELECT *,
        date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 / 60 AS minutes,
        nullif(trip_distance / nullif(minutes / 60, 0), 'NaN') AS speed,
        nullif(tip_amount / nullif(fare_amount, 0) * 100, 'NaN') AS tip_percentage,
        CASE
            WHEN hour(tpep_pickup_datetime) BETWEEN 5 AND 11 THEN 'Morning'
            WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour(tpep_pickup_datetime) BETWEEN 17 AND 20 THEN 'Evening'
            ELSE 'Night'
        END AS time_of_day,
        CASE payment_type
            WHEN 1 THEN 'Credit card'
            WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute'
            WHEN 5 THEN 'Unknown'
            WHEN 6 THEN 'Voided trip'
        END AS payment_type_name,
        date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
        date_trunc('month', delivery_date)::DATE AS delivery_month
    FROM trips
)
