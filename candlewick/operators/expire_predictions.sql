-- Log rows still alive at 2026-02-15T00:00:00Z.
SELECT * FROM prediction_log
WHERE ttl > epoch(TIMESTAMPTZ '2026-02-15 00:00:00+00')
