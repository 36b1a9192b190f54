WITH r AS (
  SELECT batch_id, count(*) AS n, min(received_at) AS lo, max(received_at) AS hi
  FROM registry_export
  GROUP BY batch_id, organization_full_name, organization_class, responsible_party, brief_title, full_title,
           overall_status, start_date, standard_age, conditions, primary_purpose, interventions,
           intervention_description, study_type, phases, outcome_measure, medical_subject_headings
)
SELECT batch_id, sum(n)::BIGINT AS row_count, count(*) AS distinct_records,
       min(lo) AS first_received_at, max(hi) AS last_received_at
FROM r GROUP BY batch_id ORDER BY batch_id
