SELECT trip_id, pickup_at, dropoff_at, status, trip_duration_minutes FROM parsed_text_trips
