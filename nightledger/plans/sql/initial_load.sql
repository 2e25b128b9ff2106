WITH no_transactions AS (FROM fct_transactions LIMIT 0),
no_blacklist AS (FROM fct_passport_blacklist LIMIT 0),
no_terminals AS (FROM dim_terminals_hist LIMIT 0),
no_cards AS (FROM dim_cards_hist LIMIT 0),
no_accounts AS (FROM dim_accounts_hist LIMIT 0),
no_clients AS (FROM dim_clients_hist LIMIT 0),
no_watermarks AS (FROM load_watermarks LIMIT 0)
SELECT table_name, row_count, key_count, last_update
FROM (
    WITH fct_transactions AS (FROM no_transactions),
    fct_passport_blacklist AS (FROM no_blacklist),
    dim_terminals_hist AS (FROM no_terminals),
    dim_cards_hist AS (FROM no_cards),
    dim_accounts_hist AS (FROM no_accounts),
    dim_clients_hist AS (FROM no_clients),
    load_watermarks AS (FROM no_watermarks)
    FROM $loaded_table_counts
)
