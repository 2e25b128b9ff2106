SELECT 'transactions' AS feed, file_name, line_no AS row_no, reason
FROM $parsed_transaction_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'passport', file_name, row_no, reason
FROM $parsed_blacklist_rows WHERE reason IS NOT NULL
UNION ALL
SELECT feed, file_name, row_no, 'missing_key'
FROM $filled_sheet_rows WHERE feed = 'terminals' AND coalesce(cells[1], '') = ''
