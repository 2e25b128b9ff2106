WITH files AS (
    SELECT file_name, count(*) AS row_count,
           split_part(file_name, '_', 1) AS feed,
           split_part(split_part(file_name, '_', -1), '.', 1) AS digits
    FROM (SELECT file_name FROM inbox_lines UNION ALL SELECT file_name FROM inbox_sheet_rows)
    GROUP BY file_name
), dated AS (
    SELECT *,
           CASE WHEN contains(file_name, '_') AND regexp_full_match(digits, '[0-9]{8}')
                     AND digits NOT LIKE '%0000'
                THEN try_strptime(digits, '%d%m%Y') END AS file_date
    FROM files
)
SELECT file_name, feed, file_date,
       CASE WHEN NOT regexp_matches(file_name, '[0-3][0-9]') THEN 'ignored'
            WHEN feed NOT IN ('transactions', 'passport', 'terminals') THEN 'unknown_feed'
            WHEN file_date IS NULL THEN 'bad_date'
            ELSE 'routed' END AS status,
       row_count
FROM dated
