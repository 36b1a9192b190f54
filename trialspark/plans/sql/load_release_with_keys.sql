-- One outcome per row, in load order: NULL key, dangling reference, repeated key, stored.
WITH o AS (
    SELECT 'release_organizations' AS t, organization_id IS NULL AS no_key, false AS lost, organization_id::VARCHAR AS k FROM release_organizations
), c AS (
    SELECT 'release_conditions' AS t, condition_id IS NULL AS no_key, false AS lost, condition_id::VARCHAR AS k FROM release_conditions
), i AS (
    SELECT 'release_interventions' AS t, intervention_id IS NULL AS no_key, false AS lost, intervention_id::VARCHAR AS k FROM release_interventions
), t AS (
    SELECT 'release_trials' AS t, trial_id IS NULL AS no_key,
        organization_id IS NOT NULL AND organization_id::VARCHAR NOT IN (SELECT k FROM o WHERE k IS NOT NULL) AS lost, trial_id::VARCHAR AS k
    FROM release_trials
), kept AS (
    SELECT DISTINCT k FROM t WHERE NOT no_key AND NOT lost
), tc AS (
    SELECT 'release_trial_conditions' AS t, trial_id IS NULL OR condition_id IS NULL AS no_key,
        trial_id::VARCHAR NOT IN (SELECT k FROM kept) OR condition_id::VARCHAR NOT IN (SELECT k FROM c WHERE k IS NOT NULL) AS lost,
        concat(trial_id, '/', condition_id) AS k
    FROM release_trial_conditions
), ti AS (
    SELECT 'release_trial_interventions' AS t, trial_id IS NULL OR intervention_id IS NULL AS no_key,
        trial_id::VARCHAR NOT IN (SELECT k FROM kept) OR intervention_id::VARCHAR NOT IN (SELECT k FROM i WHERE k IS NOT NULL) AS lost,
        concat(trial_id, '/', intervention_id) AS k
    FROM release_trial_interventions
), every AS (
    FROM o UNION ALL FROM c UNION ALL FROM i UNION ALL FROM t UNION ALL FROM tc UNION ALL FROM ti
)
SELECT t AS table_name, count(*) AS input_rows,
    count(DISTINCT k) FILTER (WHERE NOT no_key AND NOT lost) AS stored_rows,
    count(*) FILTER (WHERE no_key) AS null_key_rows,
    count(*) FILTER (WHERE NOT no_key AND lost) AS orphan_rows,
    count(*) FILTER (WHERE NOT no_key AND NOT lost) - count(DISTINCT k) FILTER (WHERE NOT no_key AND NOT lost) AS duplicate_rows
FROM every GROUP BY t
