-- Alarm episodes over 5-minute rollups: accuracy below 0.55 in 2 consecutive buckets,
-- drift above 0.15 in one.
WITH pts AS (
    SELECT DISTINCT metric_name, namespace, dimensions, value, unit, ts, received_at
    FROM metric_points WHERE metric_name IN ('RollingAccuracy', 'DriftScore')
), rollup AS (
    SELECT metric_name, dimensions['symbol'] AS symbol, floor(epoch_us(ts) / 300000000)::BIGINT AS b,
           CASE WHEN metric_name = 'RollingAccuracy' THEN avg(value) ELSE max(value) END AS stat
    FROM pts GROUP BY metric_name, dimensions['symbol'], floor(epoch_us(ts) / 300000000)
), acc AS (SELECT symbol, b FROM rollup WHERE metric_name = 'RollingAccuracy' AND stat < 0.55),
on_buckets AS (
    SELECT 'accuracy' AS alarm, a.symbol, a.b FROM acc a
    WHERE EXISTS (SELECT 1 FROM acc p WHERE p.b = a.b - 1 AND p.symbol IS NOT DISTINCT FROM a.symbol)
    UNION
    SELECT 'drift', symbol, b FROM rollup WHERE metric_name = 'DriftScore' AND stat > 0.15
), islands AS (
    SELECT *, b - row_number() OVER (PARTITION BY alarm, symbol ORDER BY b) AS island FROM on_buckets
)
SELECT alarm, symbol, make_timestamptz(min(b) * 300000000) AS first_bucket, make_timestamptz(max(b) * 300000000) AS last_bucket,
       count(*)::BIGINT AS n_buckets, make_timestamptz((max(b) + 1) * 300000000) AS recovered_at
FROM islands GROUP BY alarm, symbol, island
