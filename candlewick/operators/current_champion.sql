-- Per scope with a promotion: the last promoted run, the promotion count, and the archive size.
WITH r AS (
    SELECT run_id, model_scope, created_at, metrics.f1 AS f1,
           coalesce(max(metrics.f1) OVER (PARTITION BY model_scope ORDER BY created_at, run_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS best_before
    FROM training_runs
), d AS (
    SELECT *, CASE WHEN f1 IS NULL THEN NULL WHEN f1 > best_before THEN 'promoted' ELSE 'rejected' END AS decision
    FROM r
)
SELECT model_scope,
       arg_max(run_id, (created_at, run_id)) FILTER (WHERE decision = 'promoted') AS champion_run_id,
       (count(*) FILTER (WHERE decision = 'promoted'))::INTEGER AS model_version,
       arg_max(f1, (created_at, run_id)) FILTER (WHERE decision = 'promoted') AS champion_f1,
       max(created_at) FILTER (WHERE decision = 'promoted') AS promoted_at,
       (count(decision) - 1)::BIGINT AS n_archived
FROM d
GROUP BY model_scope
HAVING count(*) FILTER (WHERE decision = 'promoted') > 0
