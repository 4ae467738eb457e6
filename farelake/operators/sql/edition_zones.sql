-- The data records of every edition. A record or a cell ends only outside quotes.
WITH records AS (
    SELECT edition_date, unnest(
        regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')[2:]
    ) AS record
    FROM zone_editions
), split AS (
    SELECT edition_date, (SELECT tokens FROM missing_tokens) AS tokens, [
        if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS texts
    FROM records
), cleaned AS (
    SELECT edition_date, [if(list_contains(tokens, cell), NULL, cell) FOR cell IN texts] AS cells
    FROM split
)
SELECT
    edition_date,
    if(regexp_full_match(cells[1], '[+-]?\d+'), try_cast(cells[1] AS BIGINT), NULL) AS zone_id,
    cells[2] AS borough,
    cells[3] AS zone,
    cells[4] AS service_zone
FROM cleaned
