-- Request pages per symbol at 2026-03-30T00:00:00Z: a 90-day backfill in pages of 1,000
-- 15-minute bars when nothing is stored, else the latest 1,000 bars.
WITH syms AS (SELECT DISTINCT symbol FROM price_responses),
stored AS (SELECT DISTINCT symbol FROM candle_snapshots),
params AS (SELECT epoch_ms(TIMESTAMPTZ '2026-03-30 00:00:00+00') AS end_ms, 900000::BIGINT * 1000 AS span),
plan AS (
    SELECT s.symbol, st.symbol IS NULL AS backfill, p.end_ms, p.span, p.end_ms - 90 * 86400000::BIGINT AS start_ms
    FROM syms s LEFT JOIN stored st USING (symbol), params p
), pages AS (
    SELECT *, unnest(range(CASE WHEN backfill THEN CAST(ceil((end_ms - start_ms) / span) AS BIGINT) ELSE 1 END)) AS page
    FROM plan
)
SELECT symbol, CASE WHEN backfill THEN 'backfill' ELSE 'latest' END AS mode, page::INTEGER AS page,
       CASE WHEN backfill THEN start_ms + page * span ELSE end_ms - span END AS start_ms,
       least(CASE WHEN backfill THEN start_ms + page * span ELSE end_ms - span END + span, end_ms) AS end_ms,
       1000 AS "limit"
FROM pages
