SELECT file_date, cells[1] AS terminal_id, nullif(cells[2], '') AS terminal_type,
       nullif(cells[3], '') AS terminal_city, nullif(cells[4], '') AS terminal_address
FROM $filled_sheet_rows
WHERE feed = 'terminals' AND cells[1] <> ''
QUALIFY row_number() OVER (
    PARTITION BY file_date, terminal_id ORDER BY file_name DESC, row_no DESC
) = 1
