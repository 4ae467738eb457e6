SELECT trip_id, minutes AS trip_duration_minutes, speed AS average_speed_mph, tip_percentage,
    time_of_day, payment_type_name
FROM judged_trips
