SELECT payment_type_name, time_of_day,
    count(*) FILTER (t IS NULL) AS missing,
    count(*) FILTER (t <= 0) AS no_tip,
    count(*) FILTER (t > 0 AND t < 15) AS under_15,
    count(*) FILTER (t >= 15 AND t < 25) AS from_15,
    count(*) FILTER (t >= 25) AS from_25,
    100 * sum(tip_amount) FILTER (t IS NOT NULL) / sum(fare_amount) FILTER (t IS NOT NULL)
        AS weighted_percentage
FROM (SELECT *, round(tip_percentage, 6) AS t FROM clean_trips)
WHERE payment_type_name IS NOT NULL
GROUP BY ALL
