WITH r AS (
  SELECT brief_title, organization_full_name, count(*) AS n
  FROM registry_export WHERE brief_title IS NOT NULL
  GROUP BY organization_full_name, organization_class, responsible_party, brief_title, full_title,
           overall_status, start_date, standard_age, conditions, primary_purpose, interventions,
           intervention_description, study_type, phases, outcome_measure, medical_subject_headings
)
SELECT brief_title, sum(n)::BIGINT AS records, count(*) AS distinct_records,
       count(DISTINCT organization_full_name) AS organizations
FROM r GROUP BY brief_title HAVING sum(n) >= 2
