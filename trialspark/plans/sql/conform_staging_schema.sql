SELECT organization_full_name, organization_class, responsible_party, brief_title, full_title,
       overall_status, start_date, standard_age, conditions, primary_purpose, interventions,
       intervention_description, study_type, phases, outcome_measure, medical_subject_headings
FROM registry_export
