-- Candle rows of accepted price responses: status 200, a parseable array of arrays and no
-- missing or non-numeric field in any row; first row in payload order per open time.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN TRY_CAST(body::JSON AS VARCHAR[][]) END AS rows_
    FROM price_responses
    WHERE http_status = 200
), exploded AS (
    SELECT response_id, fetched_at, source, symbol, request, unnest(rows_) AS r, generate_subscripts(rows_, 1) AS pos
    FROM parsed WHERE rows_ IS NOT NULL
), fields AS (
    SELECT response_id, fetched_at, source, symbol, request, pos,
           TRY_CAST(trim(r[1]) AS BIGINT) AS open_time,
           TRY_CAST(trim(r[2]) AS DOUBLE) AS open,
           TRY_CAST(trim(r[3]) AS DOUBLE) AS high,
           TRY_CAST(trim(r[4]) AS DOUBLE) AS low,
           TRY_CAST(trim(r[5]) AS DOUBLE) AS close,
           CASE WHEN source = 'exchange' OR len(r) <> 5 THEN TRY_CAST(trim(r[6]) AS DOUBLE) ELSE 0.0 END AS volume
    FROM exploded
), bad AS (
    SELECT DISTINCT response_id FROM fields
    WHERE open_time IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
)
SELECT response_id AS snapshot_id, fetched_at, source, symbol,
       CASE WHEN source = 'exchange' THEN nullif(regexp_extract(request, '(?:^|&)interval=([^&]*)', 1), '')
            WHEN TRY_CAST(regexp_extract(request, '(?:^|&)days=([^&]*)', 1) AS INTEGER) = 1 THEN '30m'
            WHEN TRY_CAST(regexp_extract(request, '(?:^|&)days=([^&]*)', 1) AS INTEGER) <= 30 THEN '4h'
            ELSE '4d' END AS bar_interval,
       open_time, open, high, low, close, volume
FROM fields
WHERE response_id NOT IN (SELECT response_id FROM bad)
QUALIFY row_number() OVER (PARTITION BY response_id, open_time ORDER BY pos) = 1
