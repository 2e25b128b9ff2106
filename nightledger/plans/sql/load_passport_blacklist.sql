WITH staged AS $stage_blacklist,
passports AS (
    FROM fct_passport_blacklist
    UNION ALL
    SELECT passport_num, entry_dt, file_date, NULL
    FROM staged ANTI JOIN fct_passport_blacklist USING (passport_num)
    QUALIFY row_number() OVER (PARTITION BY passport_num ORDER BY file_date, entry_dt) = 1
)
SELECT passport_num, entry_dt, create_dt,
       greatest(update_dt, (
           SELECT max(file_date) FROM staged
           WHERE staged.passport_num = passports.passport_num AND file_date > create_dt
       )) AS update_dt
FROM passports
