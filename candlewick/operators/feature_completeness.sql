-- Missing core (error) and optional (warning) features of each symbol's online row.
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
), snap AS (
    SELECT * FROM compacted
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_timestamp DESC) = 1
), checked AS (
    SELECT symbol,
           list_filter([CASE WHEN volatility_10m IS NULL THEN 'volatility_10m' END, CASE WHEN volatility_30m IS NULL THEN 'volatility_30m' END, CASE WHEN volatility_ratio IS NULL THEN 'volatility_ratio' END, CASE WHEN rsi_14 IS NULL THEN 'rsi_14' END, CASE WHEN volume_spike IS NULL THEN 'volume_spike' END, CASE WHEN volume_trend IS NULL THEN 'volume_trend' END, CASE WHEN price_range_30m IS NULL THEN 'price_range_30m' END, CASE WHEN sma_10_vs_sma_30 IS NULL THEN 'sma_10_vs_sma_30' END, CASE WHEN max_drawdown_30m IS NULL THEN 'max_drawdown_30m' END, CASE WHEN candle_body_avg IS NULL THEN 'candle_body_avg' END, CASE WHEN hour_of_day IS NULL THEN 'hour_of_day' END, CASE WHEN day_of_week IS NULL THEN 'day_of_week' END], lambda x: x IS NOT NULL) AS missing_core,
           list_filter([CASE WHEN fear_greed IS NULL THEN 'fear_greed' END, CASE WHEN market_cap_change_24h IS NULL THEN 'market_cap_change_24h' END, CASE WHEN btc_dominance IS NULL THEN 'btc_dominance' END], lambda x: x IS NOT NULL) AS missing_optional
    FROM snap
)
SELECT symbol, missing_core, missing_optional,
       CASE WHEN len(missing_core) > 0 THEN 'error' WHEN len(missing_optional) > 0 THEN 'warning' ELSE 'ok' END AS status
FROM checked
