-- Metric points in 5-minute buckets per metric and symbol, each metric with its statistic.
WITH pts AS (
    SELECT DISTINCT metric_name, namespace, dimensions, value, unit, ts, received_at
    FROM metric_points
    WHERE metric_name IN ('RollingAccuracy', 'PredictionLatency', 'DriftScore', 'ModelVersion', 'RetrainCount')
)
SELECT metric_name, dimensions['symbol'] AS symbol,
       make_timestamptz((floor(epoch_us(ts) / 300000000) * 300000000)::BIGINT) AS bucket_start,
       CASE WHEN metric_name IN ('RollingAccuracy', 'PredictionLatency') THEN avg(value)
            WHEN metric_name IN ('DriftScore', 'ModelVersion') THEN max(value)
            ELSE sum(value) END AS stat,
       count(*)::BIGINT AS n_points
FROM pts GROUP BY metric_name, dimensions['symbol'], bucket_start
