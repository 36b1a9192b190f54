SELECT start_date AS raw_start_date,
       CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}') THEN 'month'
            WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'day'
            ELSE 'other' END AS shape,
       CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}') THEN CAST(strptime(start_date || '-01', '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(strptime(start_date, '%Y-%m-%d') AS DATE)
            END AS start_date,
       count(*) AS row_count
FROM registry_export GROUP BY start_date
