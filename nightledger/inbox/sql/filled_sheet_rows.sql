SELECT feed, file_name, row_no, file_date, cells
FROM inbox_sheet_rows JOIN $inbox_routing USING (file_name)
WHERE status = 'routed' AND row_no <> 1 AND list_max(cells) <> ''
  AND (feed, sheet_name) IN (('passport', 'blacklist'), ('terminals', 'terminals'))
