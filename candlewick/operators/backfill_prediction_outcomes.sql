-- The log after backfilling pending predictions (no outcome, 25 to 40 minutes old at the
-- newest request) with their realized outcome at that time.
WITH prices AS (
    SELECT symbol,
           try_strptime(regexp_extract(request, '(?:^|&)date=([0-9]{2}-[0-9]{2}-[0-9]{4})', 1), '%d-%m-%Y')::DATE AS price_date,
           TRY_CAST(json_extract(body, '$.market_data.current_price.usd') AS DOUBLE) AS price_usd,
           fetched_at, response_id
    FROM coin_responses WHERE endpoint = 'history' AND http_status = 200
), current_prices AS (
    SELECT symbol, price_date, price_usd FROM prices WHERE price_usd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY fetched_at DESC, response_id DESC) = 1
), timed AS (SELECT *, TRY_CAST(ts AS TIMESTAMPTZ) AS t FROM prediction_log),
anchor_time AS (SELECT max(t) AS as_of FROM timed),
outcomes AS (
    SELECT p.prediction_id,
           CASE WHEN a.price_usd IS NULL OR b.price_usd IS NULL OR a.price_usd = 0 THEN 'UNKNOWN'
                WHEN abs(b.price_usd - a.price_usd) / a.price_usd > 0.02 THEN 'VOLATILE' ELSE 'CALM' END AS outcome
    FROM timed p
    LEFT JOIN current_prices a ON a.symbol = p.symbol AND a.price_date = CAST(p.t AT TIME ZONE 'UTC' AS DATE)
    LEFT JOIN current_prices b ON b.symbol = p.symbol AND b.price_date = CAST((p.t + INTERVAL 30 MINUTE) AT TIME ZONE 'UTC' AS DATE)
), pending AS (
    SELECT prediction_id FROM timed, anchor_time
    WHERE actual_label IS NULL AND t BETWEEN as_of - INTERVAL 40 MINUTE AND as_of - INTERVAL 25 MINUTE
)
SELECT l.prediction_id, l.symbol, l.t, l.prediction, l.model_version,
       CASE WHEN l.actual_label IS NOT NULL THEN l.actual_label WHEN p.prediction_id IS NOT NULL THEN o.outcome END AS actual_label,
       CASE WHEN l.actual_label IS NOT NULL THEN TRY_CAST(l.backfilled_at AS TIMESTAMPTZ)
            WHEN p.prediction_id IS NOT NULL THEN (SELECT as_of FROM anchor_time)
            ELSE TRY_CAST(l.backfilled_at AS TIMESTAMPTZ) END AS backfilled_at
FROM timed l
LEFT JOIN pending p USING (prediction_id)
LEFT JOIN outcomes o USING (prediction_id)
