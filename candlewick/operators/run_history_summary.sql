-- Per scope: runs by state, promotions, median and best F1, first and last run.
WITH r AS (
    SELECT run_id, model_scope, created_at, state, metrics.f1 AS f1,
           coalesce(max(metrics.f1) OVER (PARTITION BY model_scope ORDER BY created_at, run_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS best_before
    FROM training_runs
)
SELECT model_scope,
       count(*)::BIGINT AS n_runs,
       count(*) FILTER (WHERE state = 'finished')::BIGINT AS n_finished,
       count(*) FILTER (WHERE state = 'crashed')::BIGINT AS n_crashed,
       count(*) FILTER (WHERE f1 IS NOT NULL AND f1 > best_before)::BIGINT AS n_promoted,
       median(f1) AS median_f1,
       max(f1) AS best_f1,
       min(created_at) AS first_run,
       max(created_at) AS last_run
FROM r GROUP BY model_scope
