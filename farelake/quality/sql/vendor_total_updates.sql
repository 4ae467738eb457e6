SELECT msg_offset, key, fare, sum(fare) OVER (PARTITION BY key ORDER BY msg_offset) AS total_fare
FROM accepted_messages
