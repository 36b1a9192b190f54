SELECT o.organization_name, c.condition_name, count(*) AS links
FROM release_trials t
JOIN release_organizations o ON t.organization_id = o.organization_id
JOIN release_trial_conditions tc ON t.trial_id = tc.trial_id
JOIN release_conditions c ON tc.condition_id = c.condition_id
GROUP BY o.organization_name, c.condition_name
