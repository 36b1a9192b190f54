SELECT 'registry_export' AS table_name, count(*) AS row_count FROM registry_export
UNION ALL SELECT 'release_organizations', count(*) FROM release_organizations
UNION ALL SELECT 'release_trials', count(*) FROM release_trials
UNION ALL SELECT 'release_conditions', count(*) FROM release_conditions
UNION ALL SELECT 'release_interventions', count(*) FROM release_interventions
UNION ALL SELECT 'release_trial_conditions', count(*) FROM release_trial_conditions
UNION ALL SELECT 'release_trial_interventions', count(*) FROM release_trial_interventions
