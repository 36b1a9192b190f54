WITH r AS (
  SELECT row_number() OVER () AS rid, intervention_description,
         list_distinct(list_transform(CASE WHEN interventions = '' THEN []::VARCHAR[] ELSE string_split(interventions, ';') END,
                        lambda x: trim(x, ' '))) AS toks
  FROM registry_export WHERE interventions IS NOT NULL
), t AS (SELECT rid, intervention_description, unnest(toks) AS intervention_name FROM r)
SELECT intervention_name, count(*) AS records,
       count(DISTINCT intervention_description) + max(CASE WHEN intervention_description IS NULL THEN 1 ELSE 0 END) AS variants
FROM t GROUP BY intervention_name
