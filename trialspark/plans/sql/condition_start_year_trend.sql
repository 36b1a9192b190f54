SELECT c.condition_name, CAST(year(t.start_date) AS INTEGER) AS start_year, count(*) AS trials
FROM release_trial_conditions tc
JOIN release_conditions c ON tc.condition_id = c.condition_id
JOIN release_trials t ON tc.trial_id = t.trial_id
GROUP BY 1, 2
