SELECT payment_type_name, count(VendorID) AS total_trips,
    avg(tip_percentage) AS average_tip_percentage
FROM silver
WHERE payment_type_name IS NOT NULL
GROUP BY ALL
