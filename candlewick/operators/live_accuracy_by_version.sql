-- Daily live accuracy per model version.
SELECT model_version, CAST(CAST(ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*)::BIGINT AS n_predictions,
       count(actual_label)::BIGINT AS n_resolved,
       count(*) FILTER (WHERE actual_label = 'UNKNOWN')::BIGINT AS n_unknown,
       count(*) FILTER (WHERE prediction = actual_label)::BIGINT AS n_correct,
       CASE WHEN count(actual_label) > 0
            THEN count(*) FILTER (WHERE prediction = actual_label) / count(actual_label) END AS accuracy
FROM prediction_log GROUP BY ALL
