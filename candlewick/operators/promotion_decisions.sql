-- Champion-challenger replay: promote only when F1 strictly beats the best earlier F1 (0.0 with none).
WITH r AS (
    SELECT run_id, model_scope, created_at, metrics.f1 AS f1,
           coalesce(max(metrics.f1) OVER (PARTITION BY model_scope ORDER BY created_at, run_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS best_before
    FROM training_runs
)
SELECT run_id, model_scope, created_at, f1,
       CASE WHEN f1 IS NOT NULL THEN best_before END AS champion_f1,
       CASE WHEN f1 IS NULL THEN NULL WHEN f1 > best_before THEN 'promoted' ELSE 'rejected' END AS decision
FROM r
