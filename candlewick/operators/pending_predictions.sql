-- Predictions without an outcome aged 25 to 40 minutes at the newest request time.
WITH timed AS (SELECT *, TRY_CAST(ts AS TIMESTAMPTZ) AS t FROM prediction_log),
anchor_time AS (SELECT max(t) AS as_of FROM timed)
SELECT prediction_id, t FROM timed, anchor_time
WHERE actual_label IS NULL AND t BETWEEN as_of - INTERVAL 40 MINUTE AND as_of - INTERVAL 25 MINUTE
