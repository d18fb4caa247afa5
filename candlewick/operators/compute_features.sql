-- All 15 features for every clean candle, with the daily mood and market context.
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
), clean AS (
    SELECT symbol, bar_interval, open_time, open, high, low, close, volume
    FROM good
    WHERE open_time + bar_ms <= epoch_ms(fetched_at)
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, open_time
                               ORDER BY fetched_at DESC, snapshot_id DESC, seq ASC) = 1
), mood AS (
    SELECT response_id, fetched_at, pos,
           TRY_CAST(trim(entry.timestamp) AS BIGINT) AS epoch_s,
           TRY_CAST(trim(entry.value) AS DOUBLE) AS value
    FROM (SELECT response_id, fetched_at, unnest(d) AS entry, generate_subscripts(d, 1) AS pos
          FROM (SELECT response_id, fetched_at,
                       from_json(body, '{"data":[{"timestamp":"VARCHAR","value":"VARCHAR"}]}').data AS d
                FROM index_responses
                WHERE endpoint = 'mood_index' AND http_status = 200 AND json_valid(body)))
), sentiment AS (
    SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS date, value AS fear_greed
    FROM mood
    WHERE epoch_s IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    QUALIFY row_number() OVER (PARTITION BY CAST(make_timestamp(epoch_s * 1000000) AS DATE)
                               ORDER BY fetched_at DESC, response_id DESC, pos ASC) = 1
), dates AS (
    SELECT DISTINCT symbol, CAST(epoch_ms(open_time) AS DATE) AS date FROM clean
), sent_filled AS (
    SELECT symbol, date,
           coalesce(last_value(s.fear_greed IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(s.fear_greed IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
                    50.0) AS fear_greed
    FROM dates LEFT JOIN sentiment s USING (date)
), charts AS (
    SELECT response_id, symbol, fetched_at,
           from_json(body, '{"market_caps": [["DOUBLE"]]}').market_caps AS caps
    FROM coin_responses
    WHERE endpoint = 'market_chart' AND http_status = 200 AND json_valid(body)
), samples AS (
    SELECT response_id, symbol, fetched_at, unnest(caps) AS pair FROM charts
), daily_cap AS (
    SELECT symbol, CAST(epoch_ms(pair[1]::BIGINT) AS DATE) AS date, pair[2] AS cap
    FROM samples
    WHERE pair[1] IS NOT NULL AND pair[2] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, CAST(epoch_ms(pair[1]::BIGINT) AS DATE)
                               ORDER BY pair[1] DESC, fetched_at DESC, response_id DESC) = 1
), global_resp AS (
    SELECT response_id, fetched_at, json_extract(body, '$.data.market_cap_percentage') AS m
    FROM index_responses
    WHERE endpoint = 'global' AND http_status = 200 AND json_valid(body)
), shares AS (
    SELECT response_id, fetched_at, k AS code, json_extract(m, '$."' || k || '"') AS v
    FROM global_resp, unnest(json_keys(m)) AS t(k)
    WHERE json_type(m) = 'OBJECT'
), newest_share AS (
    SELECT code, v::DOUBLE AS share
    FROM shares
    WHERE json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, response_id DESC) = 1
), anchors AS (
    SELECT d.symbol, coalesce(any_value(n.share), 55.0) AS anchor
    FROM (SELECT DISTINCT symbol FROM dates) d
    LEFT JOIN newest_share n ON n.code = lower(split_part(d.symbol, '-', 1))
    GROUP BY d.symbol
), cap_days AS (
    SELECT c.symbol, c.date,
           CASE WHEN lag(cap) OVER w IS NULL THEN 0.0
                ELSE 100.0 * (cap / NULLIF(lag(cap) OVER w, 0) - 1.0) END AS change,
           CASE WHEN lag(cap) OVER w IS NULL THEN least(greatest(a.anchor, 30.0), 80.0)
                ELSE least(greatest(a.anchor * first_value(cap) OVER w / NULLIF(lag(cap) OVER w, 0), 30.0), 80.0) END AS dominance
    FROM daily_cap c JOIN anchors a USING (symbol)
    WINDOW w AS (PARTITION BY c.symbol ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), market_filled AS (
    SELECT d.symbol, d.date,
           coalesce(last_value(cd.change IGNORE NULLS) OVER wf, first_value(cd.change IGNORE NULLS) OVER wb, 0.0) AS market_cap_change_24h,
           coalesce(last_value(cd.dominance IGNORE NULLS) OVER wf, first_value(cd.dominance IGNORE NULLS) OVER wb, CASE WHEN d.symbol IN (SELECT symbol FROM daily_cap) THEN a.anchor ELSE 55.0 END) AS btc_dominance
    FROM dates d LEFT JOIN cap_days cd USING (symbol, date) LEFT JOIN anchors a USING (symbol)
    WINDOW wf AS (PARTITION BY d.symbol ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wb AS (PARTITION BY d.symbol ORDER BY d.date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), base AS (
    SELECT *,
           row_number() OVER w - 1 AS pos,
           close / NULLIF(lag(close) OVER w, 0) - 1.0 AS ret,
           CASE WHEN lag(close) OVER w IS NOT NULL THEN greatest(close - lag(close) OVER w, 0.0) END AS gain,
           CASE WHEN lag(close) OVER w IS NOT NULL THEN greatest(lag(close) OVER w - close, 0.0) END AS loss
    FROM clean
    WINDOW w AS (PARTITION BY symbol, bar_interval ORDER BY open_time)
), frames AS (
    SELECT *,
           CASE WHEN count(ret) OVER w10 = 10 THEN stddev_samp(ret) OVER w10 END AS v10,
           CASE WHEN count(ret) OVER w30 = 30 THEN stddev_samp(ret) OVER w30 END AS v30,
           list(gain) FILTER (WHERE gain IS NOT NULL) OVER w256 AS gains,
           list(loss) FILTER (WHERE loss IS NOT NULL) OVER w256 AS losses,
           CASE WHEN count(volume) OVER w30 = 30 THEN avg(volume) OVER w30 END AS vol30,
           CASE WHEN count(volume) OVER w10 = 10 THEN avg(volume) OVER w10 END AS vol10,
           CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma10,
           CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS sma30,
           CASE WHEN count(close) OVER w30 = 30 THEN max(close) OVER w30 END AS peak,
           CASE WHEN count(high) OVER w30 = 30 THEN max(high) OVER w30 END AS hi30,
           CASE WHEN count(low) OVER w30 = 30 THEN min(low) OVER w30 END AS lo30,
           CASE WHEN count(close) OVER w10 = 10 THEN avg(abs(close - open)) OVER w10 END AS body10
    FROM base
    WINDOW w10 AS (PARTITION BY symbol, bar_interval ORDER BY open_time ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY symbol, bar_interval ORDER BY open_time ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
           w256 AS (PARTITION BY symbol, bar_interval ORDER BY open_time ROWS BETWEEN 255 PRECEDING AND CURRENT ROW)
), averaged AS (
    SELECT *,
           CASE WHEN pos >= 14 THEN list_reduce(gains, lambda acc, x: acc + (2.0::DOUBLE / 15.0) * (x - acc)) END AS g,
           CASE WHEN pos >= 14 THEN list_reduce(losses, lambda acc, x: acc + (2.0::DOUBLE / 15.0) * (x - acc)) END AS l
    FROM frames
), features AS (
    SELECT f.symbol, f.bar_interval, f.open_time, f.open, f.high, f.low, f.close, f.volume,
           v10 AS volatility_10m,
           v30 AS volatility_30m,
           v10 / NULLIF(v30, 0) AS volatility_ratio,
           CASE WHEN pos < 14 THEN NULL WHEN l = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + g / l) END AS rsi_14,
           coalesce(volume / NULLIF(vol30, 0), 1.0) AS volume_spike,
           coalesce(vol10 / NULLIF(vol30, 0), 1.0) AS volume_trend,
           hi30 - lo30 AS price_range_30m,
           sma10 / NULLIF(sma30, 0) AS sma_10_vs_sma_30,
           close / NULLIF(peak, 0) - 1.0 AS max_drawdown_30m,
           body10 AS candle_body_avg,
           hour(epoch_ms(f.open_time))::INTEGER AS hour_of_day,
           (isodow(epoch_ms(f.open_time)) - 1)::INTEGER AS day_of_week,
           s.fear_greed,
           m.market_cap_change_24h,
           m.btc_dominance
    FROM averaged f
    LEFT JOIN sent_filled s ON s.symbol = f.symbol AND s.date = CAST(epoch_ms(f.open_time) AS DATE)
    LEFT JOIN market_filled m ON m.symbol = f.symbol AND m.date = CAST(epoch_ms(f.open_time) AS DATE)
)
SELECT * FROM features
