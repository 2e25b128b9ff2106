SELECT 'clients' AS feed, client_id AS id,
       struct_pack(last_name, first_name, patronymic, date_of_birth, passport_num,
                   passport_valid_to, phone) AS state,
       rank() OVER (
           ORDER BY last_name NULLS FIRST, first_name NULLS FIRST, patronymic NULLS FIRST,
                    date_of_birth NULLS FIRST, passport_num NULLS FIRST,
                    passport_valid_to NULLS FIRST, phone NULLS FIRST
       ) AS place,
       create_dt, update_dt
FROM bank_clients
