WITH k AS (
  SELECT 'release_organizations' AS table_name, organization_id AS key_1, CAST(NULL AS BIGINT) AS key_2, count(*) AS row_count
  FROM release_organizations GROUP BY organization_id
  UNION ALL
  SELECT 'release_trials', trial_id, NULL, count(*) FROM release_trials GROUP BY trial_id
  UNION ALL
  SELECT 'release_conditions', condition_id, NULL, count(*) FROM release_conditions GROUP BY condition_id
  UNION ALL
  SELECT 'release_interventions', intervention_id, NULL, count(*) FROM release_interventions GROUP BY intervention_id
  UNION ALL
  SELECT 'release_trial_conditions', trial_id, condition_id, count(*) FROM release_trial_conditions GROUP BY trial_id, condition_id
  UNION ALL
  SELECT 'release_trial_interventions', trial_id, intervention_id, count(*) FROM release_trial_interventions GROUP BY trial_id, intervention_id
)
SELECT table_name, key_1, key_2,
       CASE WHEN key_1 IS NULL OR (key_2 IS NULL AND table_name IN ('release_trial_conditions', 'release_trial_interventions'))
            THEN 'null' ELSE 'duplicate' END AS problem,
       row_count
FROM k
WHERE key_1 IS NULL
   OR (key_2 IS NULL AND table_name IN ('release_trial_conditions', 'release_trial_interventions'))
   OR row_count > 1
