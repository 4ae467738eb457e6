SELECT * FROM judged_trips WHERE is_clean
