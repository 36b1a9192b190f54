WITH pk AS (
  SELECT 'pk:release_organizations' AS check_name, coalesce(sum(n), 0) AS violating_rows
  FROM (SELECT count(*) AS n FROM release_organizations GROUP BY organization_id HAVING organization_id IS NULL OR count(*) > 1)
  UNION ALL
  SELECT 'pk:release_trials', coalesce(sum(n), 0)
  FROM (SELECT count(*) AS n FROM release_trials GROUP BY trial_id HAVING trial_id IS NULL OR count(*) > 1)
  UNION ALL
  SELECT 'pk:release_conditions', coalesce(sum(n), 0)
  FROM (SELECT count(*) AS n FROM release_conditions GROUP BY condition_id HAVING condition_id IS NULL OR count(*) > 1)
  UNION ALL
  SELECT 'pk:release_interventions', coalesce(sum(n), 0)
  FROM (SELECT count(*) AS n FROM release_interventions GROUP BY intervention_id HAVING intervention_id IS NULL OR count(*) > 1)
  UNION ALL
  SELECT 'pk:release_trial_conditions', coalesce(sum(n), 0)
  FROM (SELECT count(*) AS n FROM release_trial_conditions GROUP BY trial_id, condition_id
        HAVING trial_id IS NULL OR condition_id IS NULL OR count(*) > 1)
  UNION ALL
  SELECT 'pk:release_trial_interventions', coalesce(sum(n), 0)
  FROM (SELECT count(*) AS n FROM release_trial_interventions GROUP BY trial_id, intervention_id
        HAVING trial_id IS NULL OR intervention_id IS NULL OR count(*) > 1)
), fk AS (
  SELECT 'fk:release_trials.organization_id' AS check_name, count(*) AS violating_rows
  FROM release_trials WHERE organization_id IS NOT NULL
   AND organization_id NOT IN (SELECT organization_id FROM release_organizations WHERE organization_id IS NOT NULL)
  UNION ALL
  SELECT 'fk:release_trial_conditions.trial_id', count(*)
  FROM release_trial_conditions WHERE trial_id IS NOT NULL
   AND trial_id NOT IN (SELECT trial_id FROM release_trials WHERE trial_id IS NOT NULL)
  UNION ALL
  SELECT 'fk:release_trial_conditions.condition_id', count(*)
  FROM release_trial_conditions WHERE condition_id IS NOT NULL
   AND condition_id NOT IN (SELECT condition_id FROM release_conditions WHERE condition_id IS NOT NULL)
  UNION ALL
  SELECT 'fk:release_trial_interventions.trial_id', count(*)
  FROM release_trial_interventions WHERE trial_id IS NOT NULL
   AND trial_id NOT IN (SELECT trial_id FROM release_trials WHERE trial_id IS NOT NULL)
  UNION ALL
  SELECT 'fk:release_trial_interventions.intervention_id', count(*)
  FROM release_trial_interventions WHERE intervention_id IS NOT NULL
   AND intervention_id NOT IN (SELECT intervention_id FROM release_interventions WHERE intervention_id IS NOT NULL)
)
SELECT check_name, CAST(violating_rows AS BIGINT) AS violating_rows, violating_rows = 0 AS passed
FROM (SELECT * FROM pk UNION ALL SELECT * FROM fk)
