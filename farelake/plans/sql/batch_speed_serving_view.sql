WITH batch AS (
    SELECT VendorID::VARCHAR AS vendor, sum(fare_amount) AS fares
    FROM clean_trips
    WHERE VendorID <> 0 AND tpep_pickup_datetime < '2023-03-01'
    GROUP BY ALL
), live AS (
    SELECT vendor, sum(fare) AS fares
    FROM accepted_messages
    WHERE pickup_at >= '2023-03-01'
    GROUP BY ALL
)
SELECT vendor, coalesce(batch.fares, 0) AS batch_fare, coalesce(live.fares, 0) AS speed_fare,
    batch_fare + speed_fare AS total_fare
FROM batch FULL JOIN live USING (vendor)
