-- One row per distinct record, with the number of distinct tokens in each of its lists.
WITH record AS (
    SELECT DISTINCT * EXCLUDE (batch_id, received_at) FROM registry_export
)
SELECT organization_full_name AS organization_name, organization_class, brief_title, full_title, phases AS phase,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}(-\d{2})?') THEN CAST(substr(start_date || '-01', 1, 10) AS DATE) END AS start_date,
    CASE WHEN coalesce(conditions, '') = '' THEN 0
        ELSE len(list_distinct(list_transform(string_split(conditions, ';'), lambda x: trim(x, ' ')))) END AS condition_links,
    CASE WHEN coalesce(interventions, '') = '' THEN 0
        ELSE len(list_distinct(list_transform(string_split(interventions, ';'), lambda x: trim(x, ' ')))) END AS intervention_links
FROM record
