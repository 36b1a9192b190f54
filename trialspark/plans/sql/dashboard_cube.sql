-- Trials per combination of filter values, for every subset of the four filters.
WITH sponsor AS (
    SELECT DISTINCT organization_id, organization_name FROM release_organizations
), disease AS (
    SELECT DISTINCT l.trial_id, n.condition_name
    FROM release_conditions n, release_trial_conditions l
    WHERE n.condition_id = l.condition_id
), fact AS (
    SELECT t.trial_id, s.organization_name, d.condition_name, t.phase, t.study_type
    FROM release_trials t LEFT JOIN sponsor s USING (organization_id) LEFT JOIN disease d ON d.trial_id = t.trial_id
    WHERE t.trial_id IS NOT NULL
)
SELECT concat_ws(',',
        CASE WHEN grouping(organization_name) = 0 THEN 'organization_name' END,
        CASE WHEN grouping(condition_name) = 0 THEN 'condition_name' END,
        CASE WHEN grouping(phase) = 0 THEN 'phase' END,
        CASE WHEN grouping(study_type) = 0 THEN 'study_type' END) AS filters,
    organization_name, condition_name, phase, study_type, count(DISTINCT trial_id) AS trials
FROM fact
GROUP BY CUBE (organization_name, condition_name, phase, study_type)
HAVING count(*) > 0
