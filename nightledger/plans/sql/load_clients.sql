WITH history AS (
    SELECT *, client_id AS id,
           struct_pack(last_name, first_name, patronymic, date_of_birth, passport_num,
                       passport_valid_to, phone) AS state
    FROM dim_clients_hist
), source AS $client_changes
SELECT * RENAME (id AS client_id) FROM $history_after_changes
