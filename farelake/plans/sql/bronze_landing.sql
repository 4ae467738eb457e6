WITH latest AS (
    SELECT file_name, coalesce(body, ''::BLOB) AS body
    FROM source_files
    WHERE http_status < 400
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY file_name)
), names AS (
    SELECT file_name, count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed_fetches
    FROM source_files
    GROUP BY ALL
)
SELECT file_name, 'raw/' || latest.file_name AS object_key, octet_length(body) AS size_bytes,
    sha256(body) AS sha256, failed_fetches
FROM names LEFT JOIN latest USING (file_name)
