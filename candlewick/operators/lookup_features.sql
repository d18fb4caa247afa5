-- Current features for every requested symbol; nulls when unknown or older than 75 minutes.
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
), anchor_time AS (SELECT max(event_timestamp) AS as_of FROM feature_rows),
snap AS (
    SELECT c.* FROM compacted c, anchor_time WHERE c.event_timestamp <= as_of
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_timestamp DESC) = 1
), requests AS (SELECT DISTINCT symbol FROM prediction_log),
joined AS (
    SELECT r.symbol, s.*, (s.event_timestamp IS NULL OR epoch_us(as_of) - epoch_us(s.event_timestamp) > 75 * 60000000::BIGINT) AS stale
    FROM requests r LEFT JOIN snap s USING (symbol), anchor_time
)
SELECT symbol, CASE WHEN NOT stale THEN event_timestamp END AS event_timestamp,
       CASE WHEN NOT stale THEN volatility_10m END AS volatility_10m,
       CASE WHEN NOT stale THEN volatility_30m END AS volatility_30m,
       CASE WHEN NOT stale THEN volatility_ratio END AS volatility_ratio,
       CASE WHEN NOT stale THEN rsi_14 END AS rsi_14,
       CASE WHEN NOT stale THEN volume_spike END AS volume_spike,
       CASE WHEN NOT stale THEN volume_trend END AS volume_trend,
       CASE WHEN NOT stale THEN price_range_30m END AS price_range_30m,
       CASE WHEN NOT stale THEN sma_10_vs_sma_30 END AS sma_10_vs_sma_30,
       CASE WHEN NOT stale THEN max_drawdown_30m END AS max_drawdown_30m,
       CASE WHEN NOT stale THEN candle_body_avg END AS candle_body_avg,
       CASE WHEN NOT stale THEN hour_of_day END AS hour_of_day,
       CASE WHEN NOT stale THEN day_of_week END AS day_of_week,
       CASE WHEN NOT stale THEN fear_greed END AS fear_greed,
       CASE WHEN NOT stale THEN market_cap_change_24h END AS market_cap_change_24h,
       CASE WHEN NOT stale THEN btc_dominance END AS btc_dominance
FROM joined
