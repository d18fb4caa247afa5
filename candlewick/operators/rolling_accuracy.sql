-- Live accuracy since 120 minutes before the newest request; null under 10 resolved rows.
WITH timed AS (SELECT *, TRY_CAST(ts AS TIMESTAMPTZ) AS t FROM prediction_log),
anchor_time AS (SELECT max(t) AS as_of FROM timed),
counted AS (SELECT * FROM timed, anchor_time WHERE t >= as_of - INTERVAL 120 MINUTE AND actual_label IS NOT NULL)
SELECT (SELECT as_of FROM anchor_time) AS as_of, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE actual_label = 'UNKNOWN')::BIGINT AS n_unknown,
       CASE WHEN count(*) >= 10 THEN count(*) FILTER (WHERE prediction = actual_label) / count(*) END AS accuracy
FROM counted
