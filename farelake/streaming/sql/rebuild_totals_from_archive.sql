SELECT key, sum(fare) AS total_fare FROM accepted_messages GROUP BY ALL
