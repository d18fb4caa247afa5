-- One clean candle per (symbol, bar_interval, open_time): complete, finished rows only,
-- newest snapshot first (fetched_at, then snapshot_id, then lowest seq).
WITH good AS (
    SELECT *,
           CASE bar_interval
               WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000
               WHEN '30m' THEN 1800000 WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000
               WHEN '1d' THEN 86400000 ELSE 900000 END AS bar_ms
    FROM candle_snapshots
    WHERE open IS NOT NULL AND NOT isnan(open)
      AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low)
      AND close IS NOT NULL AND NOT isnan(close)
      AND volume IS NOT NULL AND NOT isnan(volume)
)
SELECT symbol, bar_interval, open_time, open, high, low, close, volume, snapshot_id, fetched_at
FROM good
WHERE open_time + bar_ms <= epoch_ms(fetched_at)
QUALIFY row_number() OVER (
    PARTITION BY symbol, bar_interval, open_time
    ORDER BY fetched_at DESC, snapshot_id DESC, seq ASC) = 1
