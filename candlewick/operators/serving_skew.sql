-- Per feature: values logged with predictions against the row stored for the same moment.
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
    SELECT prediction_id, symbol, TRY_CAST(ts AS TIMESTAMPTZ) AS probe_time, features FROM prediction_log
), matched AS (
    SELECT p.prediction_id, p.symbol, p.probe_time, p.features, c.* EXCLUDE (symbol)
    FROM probes p ASOF LEFT JOIN compacted c ON p.symbol = c.symbol AND c.event_timestamp <= p.probe_time
), checked AS (
    SELECT *, event_timestamp IS NOT NULL AND epoch_us(probe_time) - epoch_us(event_timestamp) <= 75 * 60000000::BIGINT AS fresh
    FROM matched
), stored AS (
    SELECT features, unnest([
        {'feature': 'volatility_10m', 'value': volatility_10m::DOUBLE},
        {'feature': 'volatility_30m', 'value': volatility_30m::DOUBLE},
        {'feature': 'volatility_ratio', 'value': volatility_ratio::DOUBLE},
        {'feature': 'rsi_14', 'value': rsi_14::DOUBLE},
        {'feature': 'volume_spike', 'value': volume_spike::DOUBLE},
        {'feature': 'volume_trend', 'value': volume_trend::DOUBLE},
        {'feature': 'price_range_30m', 'value': price_range_30m::DOUBLE},
        {'feature': 'sma_10_vs_sma_30', 'value': sma_10_vs_sma_30::DOUBLE},
        {'feature': 'max_drawdown_30m', 'value': max_drawdown_30m::DOUBLE},
        {'feature': 'candle_body_avg', 'value': candle_body_avg::DOUBLE},
        {'feature': 'hour_of_day', 'value': hour_of_day::DOUBLE},
        {'feature': 'day_of_week', 'value': day_of_week::DOUBLE},
        {'feature': 'fear_greed', 'value': fear_greed::DOUBLE},
        {'feature': 'market_cap_change_24h', 'value': market_cap_change_24h::DOUBLE},
        {'feature': 'btc_dominance', 'value': btc_dominance::DOUBLE}
    ], recursive := true) FROM checked WHERE fresh
), pairs AS (
    SELECT feature, value AS stored, CASE WHEN NOT isnan(features[feature]) THEN features[feature] END AS logged
    FROM stored
)
SELECT feature, count(*) AS n_pairs, count(*) - count(logged) AS n_logged_missing,
       count(*) - count(stored) AS n_stored_missing,
       count(*) FILTER (logged::FLOAT <> stored::FLOAT) AS n_different,
       avg(abs(logged - stored)) AS mean_abs_diff
FROM pairs GROUP BY feature
