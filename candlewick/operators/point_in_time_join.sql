-- Each logged prediction with the newest compacted row of its symbol at or before its time,
-- at most 75 minutes old.
WITH compacted AS (
    SELECT symbol, event_timestamp, created_timestamp,
           CASE WHEN isnan(volatility_10m) THEN NULL ELSE volatility_10m END AS volatility_10m, CASE WHEN isnan(volatility_30m) THEN NULL ELSE volatility_30m END AS volatility_30m,
           CASE WHEN isnan(volatility_ratio) THEN NULL ELSE volatility_ratio END AS volatility_ratio, CASE WHEN isnan(rsi_14) THEN NULL ELSE rsi_14 END AS rsi_14,
           CASE WHEN isnan(volume_spike) THEN NULL ELSE volume_spike END AS volume_spike, CASE WHEN isnan(volume_trend) THEN NULL ELSE volume_trend END AS volume_trend,
           CASE WHEN isnan(price_range_30m) THEN NULL ELSE price_range_30m END AS price_range_30m, CASE WHEN isnan(sma_10_vs_sma_30) THEN NULL ELSE sma_10_vs_sma_30 END AS sma_10_vs_sma_30,
           CASE WHEN isnan(max_drawdown_30m) THEN NULL ELSE max_drawdown_30m END AS max_drawdown_30m, CASE WHEN isnan(candle_body_avg) THEN NULL ELSE candle_body_avg END AS candle_body_avg,
           hour_of_day, day_of_week, CASE WHEN isnan(fear_greed) THEN NULL ELSE fear_greed END AS fear_greed,
           CASE WHEN isnan(market_cap_change_24h) THEN NULL ELSE market_cap_change_24h END AS market_cap_change_24h,
           CASE WHEN isnan(btc_dominance) THEN NULL ELSE btc_dominance END AS btc_dominance, label
    FROM feature_rows
    QUALIFY row_number() OVER (PARTITION BY symbol, event_timestamp ORDER BY created_timestamp DESC) = 1
), probes AS (
    SELECT prediction_id, symbol, TRY_CAST(ts AS TIMESTAMPTZ) AS probe_time FROM prediction_log
), matched AS (
    SELECT p.prediction_id, p.symbol, p.probe_time, c.* EXCLUDE (symbol)
    FROM probes p ASOF LEFT JOIN compacted c ON p.symbol = c.symbol AND c.event_timestamp <= p.probe_time
), checked AS (
    SELECT *, event_timestamp IS NOT NULL AND epoch_us(probe_time) - epoch_us(event_timestamp) <= 75 * 60000000::BIGINT AS fresh
    FROM matched
)
SELECT prediction_id, symbol, probe_time, CASE WHEN fresh THEN event_timestamp END AS event_timestamp,
       CASE WHEN fresh THEN volatility_10m END AS volatility_10m,
       CASE WHEN fresh THEN volatility_30m END AS volatility_30m,
       CASE WHEN fresh THEN volatility_ratio END AS volatility_ratio,
       CASE WHEN fresh THEN rsi_14 END AS rsi_14,
       CASE WHEN fresh THEN volume_spike END AS volume_spike,
       CASE WHEN fresh THEN volume_trend END AS volume_trend,
       CASE WHEN fresh THEN price_range_30m END AS price_range_30m,
       CASE WHEN fresh THEN sma_10_vs_sma_30 END AS sma_10_vs_sma_30,
       CASE WHEN fresh THEN max_drawdown_30m END AS max_drawdown_30m,
       CASE WHEN fresh THEN candle_body_avg END AS candle_body_avg,
       CASE WHEN fresh THEN hour_of_day END AS hour_of_day,
       CASE WHEN fresh THEN day_of_week END AS day_of_week,
       CASE WHEN fresh THEN fear_greed END AS fear_greed,
       CASE WHEN fresh THEN market_cap_change_24h END AS market_cap_change_24h,
       CASE WHEN fresh THEN btc_dominance END AS btc_dominance
FROM checked
