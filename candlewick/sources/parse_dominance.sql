-- Market-share numbers per global response and coin code; text and nulls give no row.
WITH global_resp AS (
    SELECT response_id, fetched_at, json_extract(body, '$.data.market_cap_percentage') AS m
    FROM index_responses
    WHERE endpoint = 'global' AND http_status = 200 AND json_valid(body)
), shares AS (
    SELECT response_id, fetched_at, k AS code, json_extract(m, '$."' || k || '"') AS v
    FROM global_resp, unnest(json_keys(m)) AS t(k)
    WHERE json_type(m) = 'OBJECT'
)
SELECT response_id, fetched_at, code, v::DOUBLE AS share
FROM shares WHERE json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
