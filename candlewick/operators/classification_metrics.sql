-- Live accuracy and positive-class F1 per model version over resolved predictions.
SELECT model_version,
       count(*)::BIGINT AS n,
       count(*) FILTER (WHERE prediction = 'VOLATILE' AND actual_label = 'VOLATILE')::BIGINT AS tp,
       count(*) FILTER (WHERE prediction = 'VOLATILE' AND actual_label <> 'VOLATILE')::BIGINT AS fp,
       count(*) FILTER (WHERE prediction = 'CALM' AND actual_label = 'VOLATILE')::BIGINT AS fn,
       count(*) FILTER (WHERE prediction = actual_label) / count(*) AS accuracy,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM prediction_log
WHERE actual_label IS NOT NULL
GROUP BY model_version
