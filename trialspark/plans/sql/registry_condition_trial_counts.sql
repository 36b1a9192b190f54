WITH s AS (
  SELECT *, row_number() OVER () AS rid,
         list_transform(CASE WHEN conditions = '' THEN []::VARCHAR[] ELSE string_split(conditions, ';') END,
                        lambda x: trim(x, ' ')) AS ctoks,
         list_transform(CASE WHEN interventions = '' THEN []::VARCHAR[] ELSE string_split(interventions, ';') END,
                        lambda x: trim(x, ' ')) AS itoks
  FROM registry_export
), orgs AS (
  SELECT DISTINCT organization_full_name AS organization_name, organization_class FROM s
), trials AS (
  SELECT row_number() OVER () AS tid, s.brief_title, s.phases AS phase, s.start_date AS raw_date,
         o.organization_name, o.organization_class
  FROM s JOIN orgs o ON s.organization_full_name = o.organization_name
), title_conditions AS (
  SELECT DISTINCT brief_title, unnest(ctoks) AS condition_name FROM s WHERE brief_title IS NOT NULL
), title_interventions AS (
  SELECT DISTINCT brief_title, unnest(itoks) AS intervention_name FROM s WHERE brief_title IS NOT NULL
), interventions AS (
  SELECT DISTINCT unnest(itoks) AS intervention_name, intervention_description AS description FROM s
), trial_conditions AS (
  SELECT t.tid, x.condition_name FROM trials t JOIN title_conditions x ON t.brief_title = x.brief_title
), trial_interventions AS (
  SELECT t.tid, i.intervention_name, i.description
  FROM trials t JOIN title_interventions x ON t.brief_title = x.brief_title
  JOIN interventions i ON x.intervention_name = i.intervention_name
)
SELECT condition_name, count(*) AS total_trials FROM trial_conditions GROUP BY condition_name
