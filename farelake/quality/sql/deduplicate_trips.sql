SELECT * FROM latest_trips
