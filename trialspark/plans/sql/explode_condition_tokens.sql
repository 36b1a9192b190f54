WITH l AS (
  SELECT brief_title,
         list_transform(CASE WHEN conditions = '' THEN []::VARCHAR[] ELSE string_split(conditions, ';') END,
                        lambda x: trim(x, ' ')) AS toks
  FROM registry_export WHERE conditions IS NOT NULL
)
SELECT brief_title, CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS token_no, unnest(toks) AS condition_name
FROM l WHERE len(toks) > 0
