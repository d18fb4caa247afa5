-- Mean latency over the 5 minutes up to the newest request.
WITH timed AS (SELECT *, TRY_CAST(ts AS TIMESTAMPTZ) AS t FROM prediction_log),
anchor_time AS (SELECT max(t) AS as_of FROM timed)
SELECT (SELECT as_of FROM anchor_time) AS as_of, count(*)::BIGINT AS n_rows, avg(latency_ms) AS mean_latency_ms
FROM timed, anchor_time WHERE t BETWEEN as_of - INTERVAL 5 MINUTE AND as_of
