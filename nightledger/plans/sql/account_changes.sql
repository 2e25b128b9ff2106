SELECT 'accounts' AS feed, account AS id, struct_pack(valid_to, client) AS state,
       rank() OVER (ORDER BY valid_to NULLS FIRST, client NULLS FIRST) AS place,
       create_dt, update_dt
FROM bank_accounts
