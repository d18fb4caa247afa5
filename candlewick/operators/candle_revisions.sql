-- Per series: bars, bars in several snapshots, revised bars, unfinished (snapshot, bar) pairs.
WITH good AS (
    SELECT *,
           CASE bar_interval
               WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000
               WHEN '30m' THEN 1800000 WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000
               WHEN '1d' THEN 86400000 ELSE 900000 END AS bar_ms
    FROM candle_snapshots
    WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
      AND volume IS NOT NULL AND NOT isnan(volume)
), bars AS (
    SELECT symbol, bar_interval, open_time,
           count(DISTINCT snapshot_id) AS n_snap,
           count(DISTINCT (open, high, low, close, volume)) AS n_values
    FROM good GROUP BY ALL
), unfinished AS (
    SELECT symbol, bar_interval, count(*) AS n_unfinished
    FROM (SELECT DISTINCT symbol, bar_interval, snapshot_id, open_time FROM good
          WHERE open_time + bar_ms > epoch_ms(fetched_at))
    GROUP BY ALL
)
SELECT b.symbol, b.bar_interval,
       count(*)::BIGINT AS n_bars,
       count(*) FILTER (WHERE n_snap >= 2)::BIGINT AS n_multi,
       count(*) FILTER (WHERE n_values >= 2)::BIGINT AS n_revised,
       coalesce(any_value(u.n_unfinished), 0)::BIGINT AS n_unfinished
FROM bars b LEFT JOIN unfinished u USING (symbol, bar_interval)
GROUP BY b.symbol, b.bar_interval
