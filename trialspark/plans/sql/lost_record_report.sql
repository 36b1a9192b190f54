SELECT 'no_organization' AS reason, count(*) FILTER (WHERE organization_full_name IS NULL) AS row_count FROM registry_export
UNION ALL
SELECT 'no_title', count(*) FILTER (WHERE organization_full_name IS NOT NULL AND brief_title IS NULL) FROM registry_export
UNION ALL
SELECT 'unparsed_start_date', count(*) FILTER (
  WHERE start_date IS NULL OR NOT (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}')
                                   OR regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')))
FROM registry_export
