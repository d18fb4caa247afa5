-- One retrain request per drift stamp above 0.13: earliest reading, then arrival, then symbol.
WITH pts AS (
    SELECT DISTINCT metric_name, namespace, dimensions, value, unit, ts, received_at
    FROM metric_points WHERE metric_name = 'DriftScore' AND value > 0.13
), keyed AS (
    SELECT *, 'drift_' || strftime(ts AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') AS request_id, dimensions['symbol'] AS symbol
    FROM pts
)
SELECT request_id, ts AS requested_at, symbol, value AS drift_score, 'feature_drift' AS reason
FROM keyed
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, received_at, symbol NULLS LAST) = 1
