SELECT 'cards' AS feed, * FROM (
    WITH loaded AS (SELECT *, card_num AS id, struct_pack(account) AS state FROM $load_cards),
    bank AS $card_changes
    FROM $drifted_keys
)
UNION ALL
SELECT 'accounts', * FROM (
    WITH loaded AS (
        SELECT *, account AS id, struct_pack(valid_to, client) AS state FROM $load_accounts
    ), bank AS $account_changes
    FROM $drifted_keys
)
UNION ALL
SELECT 'clients', * FROM (
    WITH loaded AS (
        SELECT *, client_id AS id,
               struct_pack(last_name, first_name, patronymic, date_of_birth, passport_num,
                           passport_valid_to, phone) AS state
        FROM $load_clients
    ), bank AS $client_changes
    FROM $drifted_keys
)
