-- Landed rows with a null or NaN value, naming the first bad column.
SELECT snapshot_id, seq, symbol, open_time,
       CASE WHEN open IS NULL OR isnan(open) THEN 'Null value in open'
            WHEN high IS NULL OR isnan(high) THEN 'Null value in high'
            WHEN low IS NULL OR isnan(low) THEN 'Null value in low'
            WHEN close IS NULL OR isnan(close) THEN 'Null value in close'
            WHEN volume IS NULL OR isnan(volume) THEN 'Null value in volume' END AS reason
FROM candle_snapshots
WHERE open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL OR isnan(low)
   OR close IS NULL OR isnan(close) OR volume IS NULL OR isnan(volume)
