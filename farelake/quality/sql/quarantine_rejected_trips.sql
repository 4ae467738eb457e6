SELECT trip_id, VendorID, delivery_date, concat_ws(
    ',',
    if(good_duration, NULL, 'duration'),
    if(good_fare, NULL, 'fare'),
    if(good_passengers, NULL, 'passengers'),
    if(good_speed, NULL, 'speed')
) AS reasons
FROM judged_trips
WHERE NOT is_clean
