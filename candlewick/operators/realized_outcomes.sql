-- Outcome per prediction from the current daily prices at t and t + 30 minutes.
WITH prices AS (
    SELECT symbol,
           try_strptime(regexp_extract(request, '(?:^|&)date=([0-9]{2}-[0-9]{2}-[0-9]{4})', 1), '%d-%m-%Y')::DATE AS price_date,
           TRY_CAST(json_extract(body, '$.market_data.current_price.usd') AS DOUBLE) AS price_usd,
           fetched_at, response_id
    FROM coin_responses WHERE endpoint = 'history' AND http_status = 200
), current_prices AS (
    SELECT symbol, price_date, price_usd FROM prices WHERE price_usd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY fetched_at DESC, response_id DESC) = 1
), timed AS (SELECT prediction_id, symbol, TRY_CAST(ts AS TIMESTAMPTZ) AS t FROM prediction_log),
joined AS (
    SELECT t.prediction_id, t.t, a.price_usd AS p0, b.price_usd AS p1
    FROM timed t
    LEFT JOIN current_prices a ON a.symbol = t.symbol AND a.price_date = CAST(t.t AT TIME ZONE 'UTC' AS DATE)
    LEFT JOIN current_prices b ON b.symbol = t.symbol AND b.price_date = CAST((t.t + INTERVAL 30 MINUTE) AT TIME ZONE 'UTC' AS DATE)
)
SELECT prediction_id, t, p0, p1,
       CASE WHEN p0 IS NULL OR p1 IS NULL OR p0 = 0 THEN 'UNKNOWN'
            WHEN abs(p1 - p0) / p0 > 0.02 THEN 'VOLATILE' ELSE 'CALM' END AS outcome
FROM joined
