WITH staged AS $stage_blacklist,
mentions AS (
    SELECT passport_num, entry_dt, file_date AS listed FROM staged
    UNION ALL SELECT passport_num, entry_dt, create_dt FROM fct_passport_blacklist
    UNION ALL SELECT passport_num, entry_dt, update_dt FROM fct_passport_blacklist
)
SELECT passport_num, min(entry_dt) AS entry_dt, max(listed) AS last_listed
FROM mentions
WHERE EXISTS (FROM staged)
  AND passport_num NOT IN (
      SELECT passport_num FROM staged WHERE file_date = (SELECT max(file_date) FROM staged)
  )
GROUP BY passport_num
