-- Daily USD price per history response; the newest priced row per symbol and date is current.
WITH rows AS (
    SELECT response_id, symbol, fetched_at,
           try_strptime(regexp_extract(request, '(?:^|&)date=([0-9]{2}-[0-9]{2}-[0-9]{4})', 1), '%d-%m-%Y')::DATE AS price_date,
           TRY_CAST(json_extract(body, '$.market_data.current_price.usd') AS DOUBLE) AS price_usd
    FROM coin_responses
    WHERE endpoint = 'history' AND http_status = 200
)
SELECT response_id, symbol, price_date, price_usd,
       coalesce(price_usd IS NOT NULL AND row_number() OVER (
           PARTITION BY symbol, price_date, price_usd IS NOT NULL
           ORDER BY fetched_at DESC, response_id DESC) = 1, false) AS is_current
FROM rows
