SELECT organization_full_name AS organization_name, count(DISTINCT brief_title) AS est_titles
FROM registry_export WHERE organization_full_name IS NOT NULL
GROUP BY organization_full_name
