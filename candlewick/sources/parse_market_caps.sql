-- Every [epoch ms, cap] pair of market-chart responses with its position.
WITH charts AS (
    SELECT response_id, symbol,
           from_json(body, '{"market_caps": [["DOUBLE"]]}').market_caps AS caps
    FROM coin_responses
    WHERE endpoint = 'market_chart' AND http_status = 200 AND json_valid(body)
), pairs AS (
    SELECT response_id, symbol, unnest(caps) AS pair, generate_subscripts(caps, 1) - 1 AS position
    FROM charts
)
SELECT response_id, symbol, position::INTEGER AS position,
       epoch_ms(pair[1]::BIGINT) AS sample_time,
       CAST(epoch_ms(pair[1]::BIGINT) AS DATE) AS sample_date,
       pair[2] AS market_cap
FROM pairs
