-- Every row of each symbol's newest snapshot (greatest snapshot_id as text).
SELECT s.*
FROM candle_snapshots s
JOIN (SELECT symbol, max(snapshot_id) AS snapshot_id FROM candle_snapshots GROUP BY symbol) m
  USING (symbol, snapshot_id)
