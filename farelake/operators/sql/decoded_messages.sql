-- Every message with its status. DuckDB's JSON parser also takes trailing commas and bare
-- infinities and reformats numbers, so those cases are left to the decoder's own tests.
WITH texts AS MATERIALIZED (
    SELECT *, try(decode(payload)) AS text, if(json_valid(text), text, NULL) AS body
    FROM trip_events
), fields AS MATERIALIZED (
    SELECT *,
        json_type(body, '$.VendorID') AS vendor_kind,
        json_extract_string(body, '$.VendorID') AS vendor_text,
        trim(json_extract_string(body, '$.fare_amount')) AS fare_text,
        CASE
            WHEN json_type(body, '$.fare_amount') IS NULL THEN 0
            WHEN regexp_full_match(fare_text, '(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan')
                THEN try_cast(fare_text AS DOUBLE)
        END AS amount,
        [
            if(json_type(value) LIKE '%BIGINT', try_cast(value AS BIGINT), NULL)
            FOR value IN json_extract(body, ['$.trip_id', '$.PULocationID', '$.DOLocationID'])
        ] AS ids,
        [
            if(value SIMILAR TO '\d{4}-\d\d-\d\d.*', try_cast(value AS TIMESTAMP), NULL)
            FOR value IN json_extract_string(
                body, ['$.tpep_pickup_datetime', '$.tpep_dropoff_datetime']
            )
        ] AS times
    FROM texts
)
SELECT msg_offset, sent_at, payload,
    CASE
        WHEN payload IS NOT NULL AND text IS NULL THEN 'bad_encoding'
        WHEN body IS NULL THEN 'bad_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
        WHEN amount IS NULL OR isinf(amount) THEN 'bad_fare'
        WHEN vendor_text IS NULL OR vendor_text = '' THEN 'no_vendor'
        WHEN vendor_kind <> 'VARCHAR'
            AND (vendor_text IN ('false', '[]', '{}') OR try_cast(vendor_text AS DOUBLE) = 0)
            THEN 'no_vendor'
        WHEN isnan(amount) OR amount <= 0 THEN 'no_fare'
        ELSE 'accepted'
    END AS status,
    if(status IN ('no_fare', 'accepted'), vendor_text, NULL) AS vendor,
    if(status IN ('no_vendor', 'no_fare', 'accepted'), nullif(amount, 'NaN'), NULL) AS fare,
    ids[1] AS trip_id,
    ids[2] AS PULocationID,
    ids[3] AS DOLocationID,
    times[1] AS pickup_at,
    times[2] AS dropoff_at
FROM fields
