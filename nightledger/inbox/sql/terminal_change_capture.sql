WITH newest AS (
    FROM $stage_terminals QUALIFY file_date = max(file_date) OVER ()
)
SELECT terminal_id,
       CASE WHEN o.effective_from IS NULL THEN 'I' WHEN n.file_date IS NULL THEN 'D' ELSE 'U' END
           AS change_type,
       o.terminal_type AS old_type, o.terminal_city AS old_city, o.terminal_address AS old_address,
       n.terminal_type AS new_type, n.terminal_city AS new_city, n.terminal_address AS new_address
FROM $live_terminals o FULL JOIN newest n USING (terminal_id)
WHERE EXISTS (FROM newest)
  AND (change_type <> 'U'
       OR (old_type, old_city, old_address) IS DISTINCT FROM (new_type, new_city, new_address))
