WITH j AS (
  SELECT t.trial_id, t.start_date, o.organization_name
  FROM release_trials t JOIN release_organizations o ON t.organization_id = o.organization_id
), base AS (
  SELECT organization_name, count(*) AS trials, min(start_date) AS first_start, max(start_date) AS last_start
  FROM j GROUP BY organization_name
), conds AS (
  SELECT j.organization_name, count(DISTINCT c.condition_name) AS conditions
  FROM j JOIN release_trial_conditions tc ON j.trial_id = tc.trial_id
  JOIN release_conditions c ON tc.condition_id = c.condition_id
  GROUP BY j.organization_name
), intvs AS (
  SELECT j.organization_name, count(DISTINCT i.intervention_name) AS interventions
  FROM j JOIN release_trial_interventions ti ON j.trial_id = ti.trial_id
  JOIN release_interventions i ON ti.intervention_id = i.intervention_id
  GROUP BY j.organization_name
)
SELECT b.organization_name, b.trials,
       coalesce(c.conditions, 0) AS conditions, coalesce(i.interventions, 0) AS interventions,
       b.first_start, b.last_start
FROM base b
LEFT JOIN conds c ON b.organization_name IS NOT DISTINCT FROM c.organization_name
LEFT JOIN intvs i ON b.organization_name IS NOT DISTINCT FROM i.organization_name
