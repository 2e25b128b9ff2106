WITH lines AS (
    SELECT file_name, line_no, file_date, string_split(line_text, ';') AS f,
           split_part(ltrim(f[3], ' '), ' ', 1) AS token
    FROM inbox_lines JOIN $inbox_routing USING (file_name)
    WHERE feed = 'transactions' AND status = 'routed' AND line_no <> 1 AND line_text <> ''
), typed AS (
    SELECT file_name, line_no, file_date,
           nullif(f[1], '') AS trans_id,
           CASE WHEN length(f[2]) = 19 AND f[2] NOT LIKE '0000%'
                     AND CAST(try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS VARCHAR) = f[2]
                THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS trans_date,
           nullif(f[4], '') AS card_num,
           nullif(f[5], '') AS oper_type,
           CASE WHEN regexp_full_match(token, '-?[0-9]{1,15}([,.][0-9]+)?')
                THEN try_cast(replace(token, ',', '.') AS DECIMAL(18, 2)) END AS amt,
           nullif(f[6], '') AS oper_result,
           nullif(f[7], '') AS terminal,
           len(f) AS fields
    FROM lines
)
SELECT * EXCLUDE (fields),
       CASE WHEN fields <> 7 THEN 'field_count'
            WHEN trans_id IS NULL THEN 'missing_key'
            WHEN trans_date IS NULL THEN 'bad_date'
            WHEN amt IS NULL THEN 'bad_amount' END AS reason
FROM typed
