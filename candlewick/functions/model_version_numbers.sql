-- Distinct version strings, the integer after leading 'v' characters, and their counts.
SELECT model_version,
       CASE WHEN regexp_matches(regexp_replace(model_version, '^v+', ''), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(model_version, '^v+', '') AS INTEGER) END AS version_number,
       count(*)::BIGINT AS n_predictions
FROM prediction_log GROUP BY model_version
