SELECT 'release_trials' AS child_table, 'organization_id' AS child_column, 'release_organizations' AS parent_table,
       organization_id AS orphan_id, count(*) AS row_count
FROM release_trials
WHERE organization_id IS NOT NULL
  AND organization_id NOT IN (SELECT organization_id FROM release_organizations WHERE organization_id IS NOT NULL)
GROUP BY organization_id
UNION ALL
SELECT 'release_trial_conditions', 'trial_id', 'release_trials', trial_id, count(*)
FROM release_trial_conditions
WHERE trial_id IS NOT NULL AND trial_id NOT IN (SELECT trial_id FROM release_trials WHERE trial_id IS NOT NULL)
GROUP BY trial_id
UNION ALL
SELECT 'release_trial_conditions', 'condition_id', 'release_conditions', condition_id, count(*)
FROM release_trial_conditions
WHERE condition_id IS NOT NULL AND condition_id NOT IN (SELECT condition_id FROM release_conditions WHERE condition_id IS NOT NULL)
GROUP BY condition_id
UNION ALL
SELECT 'release_trial_interventions', 'trial_id', 'release_trials', trial_id, count(*)
FROM release_trial_interventions
WHERE trial_id IS NOT NULL AND trial_id NOT IN (SELECT trial_id FROM release_trials WHERE trial_id IS NOT NULL)
GROUP BY trial_id
UNION ALL
SELECT 'release_trial_interventions', 'intervention_id', 'release_interventions', intervention_id, count(*)
FROM release_trial_interventions
WHERE intervention_id IS NOT NULL AND intervention_id NOT IN (SELECT intervention_id FROM release_interventions WHERE intervention_id IS NOT NULL)
GROUP BY intervention_id
