-- ROC AUC per model version: share of (positive, negative) pairs ranked correctly, ties one half.
WITH rows AS (
    SELECT model_version, probability, actual_label = 'VOLATILE' AS pos
    FROM prediction_log WHERE actual_label IN ('VOLATILE', 'CALM')
), counts AS (
    SELECT model_version, count(*) FILTER (WHERE pos) AS n_pos, count(*) FILTER (WHERE NOT pos) AS n_neg
    FROM rows GROUP BY model_version
), pairs AS (
    SELECT p.model_version,
           sum(CASE WHEN p.probability > n.probability THEN 1.0
                    WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END) AS wins
    FROM rows p JOIN rows n ON p.model_version = n.model_version AND p.pos AND NOT n.pos
    GROUP BY p.model_version
)
SELECT c.model_version, c.n_pos::BIGINT AS n_pos, c.n_neg::BIGINT AS n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN pairs.wins / (c.n_pos * c.n_neg) END AS roc_auc
FROM counts c LEFT JOIN pairs USING (model_version)
