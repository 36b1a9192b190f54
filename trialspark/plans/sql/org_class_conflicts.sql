SELECT organization_full_name AS organization_name,
       count(DISTINCT organization_class) + max(CASE WHEN organization_class IS NULL THEN 1 ELSE 0 END) AS classes,
       count(*) AS records,
       count(*) * (count(DISTINCT organization_class) + max(CASE WHEN organization_class IS NULL THEN 1 ELSE 0 END)) AS trials
FROM registry_export WHERE organization_full_name IS NOT NULL
GROUP BY organization_full_name
HAVING count(DISTINCT organization_class) + max(CASE WHEN organization_class IS NULL THEN 1 ELSE 0 END) >= 2
