-- Every 15-minute slot of the 90 days before 2026-03-30 for each symbol: the stored bar, else the
-- newest finished bar of an accepted exchange page, else nulls.
WITH stored AS (
    SELECT symbol, open_time, open, high, low, close, volume
    FROM candle_snapshots
    WHERE bar_interval = '15m' AND open_time + 900000 <= epoch_ms(fetched_at)
      AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close) AND NOT isnan(volume)
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY fetched_at DESC, snapshot_id DESC, seq) = 1
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN TRY_CAST(body::JSON AS VARCHAR[][]) END AS rows_
    FROM price_responses
    WHERE http_status = 200 AND source = 'exchange' AND regexp_extract(request, '(?:^|&)interval=([^&]*)', 1) = '15m'
), fields AS (
    SELECT response_id, fetched_at, symbol, pos, TRY_CAST(trim(r[1]) AS BIGINT) AS open_time,
           TRY_CAST(trim(r[2]) AS DOUBLE) AS open, TRY_CAST(trim(r[3]) AS DOUBLE) AS high,
           TRY_CAST(trim(r[4]) AS DOUBLE) AS low, TRY_CAST(trim(r[5]) AS DOUBLE) AS close,
           TRY_CAST(trim(r[6]) AS DOUBLE) AS volume
    FROM (SELECT *, unnest(rows_) AS r, generate_subscripts(rows_, 1) AS pos FROM parsed WHERE rows_ IS NOT NULL)
), pages AS (
    SELECT * FROM fields
    WHERE open_time + 900000 <= epoch_ms(fetched_at) AND response_id NOT IN (
        SELECT response_id FROM fields
        WHERE open_time IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL)
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY fetched_at DESC, response_id DESC, pos) = 1
), slots AS (
    SELECT symbol, epoch_ms(TIMESTAMP '2026-03-30') - 900000 * unnest(range(1, 8641)) AS open_time
    FROM (SELECT symbol FROM stored UNION SELECT symbol FROM pages)
)
SELECT s.symbol, s.open_time,
       CASE WHEN b.symbol IS NOT NULL THEN b.open ELSE p.open END AS open,
       CASE WHEN b.symbol IS NOT NULL THEN b.high ELSE p.high END AS high,
       CASE WHEN b.symbol IS NOT NULL THEN b.low ELSE p.low END AS low,
       CASE WHEN b.symbol IS NOT NULL THEN b.close ELSE p.close END AS close,
       CASE WHEN b.symbol IS NOT NULL THEN b.volume ELSE p.volume END AS volume,
       CASE WHEN b.symbol IS NOT NULL THEN 'stored' WHEN p.symbol IS NOT NULL THEN 'page' END AS filled_from
FROM slots s
LEFT JOIN stored b ON s.symbol = b.symbol AND s.open_time = b.open_time
LEFT JOIN pages p ON s.symbol = p.symbol AND s.open_time = p.open_time
