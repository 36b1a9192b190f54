WITH t AS (
  SELECT unnest(list_transform(CASE WHEN conditions = '' THEN []::VARCHAR[] ELSE string_split(conditions, ';') END,
                               lambda x: trim(x, ' '))) AS condition_name
  FROM registry_export WHERE conditions IS NOT NULL
)
SELECT condition_name, count(*) AS occurrences FROM t GROUP BY condition_name
