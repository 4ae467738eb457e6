WITH days AS (
    SELECT VendorID, tpep_pickup_datetime::DATE AS pickup_date, sum(fare_amount) AS revenue
    FROM clean_trips
    WHERE VendorID <> 0
    GROUP BY ALL
)
SELECT today.*,
    today.revenue / sum(today.revenue) OVER (PARTITION BY today.pickup_date) AS day_share,
    sum(past.revenue) FILTER (today.pickup_date - past.pickup_date <= 6) AS trailing_week,
    sum(past.revenue) FILTER (past.pickup_date >= date_trunc('month', today.pickup_date))
        AS month_to_date,
    today.revenue / sum(past.revenue) FILTER (today.pickup_date - past.pickup_date = 7)
        AS week_ratio
FROM days AS today
JOIN days AS past ON past.VendorID = today.VendorID AND past.pickup_date <= today.pickup_date
GROUP BY today.VendorID, today.pickup_date, today.revenue
