WITH t AS (
  SELECT unnest(list_transform(CASE WHEN conditions = '' THEN []::VARCHAR[] ELSE string_split(conditions, ';') END,
                               lambda x: trim(x, ' '))) AS token
  FROM registry_export WHERE conditions IS NOT NULL
), f AS (
  SELECT token,
         regexp_replace(lower(token),
           '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS folded_name
  FROM t
)
SELECT folded_name, count(DISTINCT token) AS spellings, count(*) AS occurrences
FROM f GROUP BY folded_name HAVING count(DISTINCT token) >= 2
