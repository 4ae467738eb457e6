SELECT *, 'realtime_fare:vendor:' || vendor AS key FROM decoded_messages WHERE status = 'accepted'
