SELECT file_name, row_no, file_date,
       nullif(cells[2], '') AS passport_num,
       CASE WHEN length(cells[1]) = 10 AND CAST(try_cast(cells[1] AS DATE) AS VARCHAR) = cells[1]
            THEN try_cast(cells[1] AS DATE) END AS entry_dt,
       CASE WHEN passport_num IS NULL THEN 'missing_key'
            WHEN entry_dt IS NULL THEN 'bad_date' END AS reason
FROM $filled_sheet_rows
WHERE feed = 'passport'
