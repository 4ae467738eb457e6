SELECT grouping(pickup_borough, time_of_day, payment_type)::INTEGER AS rolled_up,
    pickup_borough, time_of_day, payment_type, count(VendorID) AS total_trips,
    sum(fare_amount) AS total_fare, avg(minutes) AS average_duration_mins
FROM silver
GROUP BY CUBE (pickup_borough, time_of_day, payment_type)
HAVING count(*) > 0
