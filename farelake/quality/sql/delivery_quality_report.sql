SELECT delivery_date, VendorID, count(*) AS row_count,
    count(*) FILTER (NOT good_duration) AS bad_duration,
    count(*) FILTER (NOT good_fare) AS bad_fare,
    count(*) FILTER (NOT good_passengers) AS bad_passengers,
    count(*) FILTER (NOT good_speed) AS bad_speed,
    count(*) FILTER (is_clean) AS kept,
    kept / row_count AS kept_share,
    count(*) FILTER (delivery_date - tpep_dropoff_datetime::DATE > 1) AS late_rows
FROM judged_trips
GROUP BY delivery_date, VendorID
