-- Positive-class weight per symbol from its training split.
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
), ts AS (
    SELECT * FROM compacted WHERE volatility_10m IS NOT NULL AND volatility_30m IS NOT NULL AND volatility_ratio IS NOT NULL AND rsi_14 IS NOT NULL AND volume_spike IS NOT NULL AND volume_trend IS NOT NULL AND price_range_30m IS NOT NULL AND sma_10_vs_sma_30 IS NOT NULL AND max_drawdown_30m IS NOT NULL AND candle_body_avg IS NOT NULL AND hour_of_day IS NOT NULL AND day_of_week IS NOT NULL AND fear_greed IS NOT NULL AND market_cap_change_24h IS NOT NULL AND btc_dominance IS NOT NULL AND label IS NOT NULL
), numbered AS (
    SELECT symbol, label, row_number() OVER (PARTITION BY symbol ORDER BY event_timestamp) - 1 AS pos,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM ts
), train AS (SELECT * FROM numbered WHERE pos < floor(0.8 * n) AND floor(0.8 * n) > 0 AND floor(0.8 * n) < n)
SELECT symbol, count(*) FILTER (WHERE label = 1)::BIGINT AS n_pos, count(*) FILTER (WHERE label = 0)::BIGINT AS n_neg,
       CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN 1.0
            ELSE count(*) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 1) END AS pos_weight
FROM train GROUP BY symbol
