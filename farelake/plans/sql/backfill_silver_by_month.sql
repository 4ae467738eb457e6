SELECT pickup_month, delivery_month, count(*) AS row_count, sum(fare_amount) AS total_fare
FROM silver
GROUP BY ALL
