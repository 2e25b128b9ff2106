WITH new_transactions AS MATERIALIZED $load_transactions,
new_blacklist AS MATERIALIZED $load_passport_blacklist,
new_terminals AS MATERIALIZED $load_terminals,
new_cards AS MATERIALIZED $load_cards,
new_accounts AS MATERIALIZED $load_accounts,
new_clients AS MATERIALIZED $load_clients
SELECT * REPLACE (TIMESTAMP '2024-03-15' AS report_dt)
FROM (
    WITH fct_transactions AS (FROM new_transactions),
    fct_passport_blacklist AS (FROM new_blacklist),
    dim_terminals_hist AS (FROM new_terminals),
    dim_cards_hist AS (FROM new_cards),
    dim_accounts_hist AS (FROM new_accounts),
    dim_clients_hist AS (FROM new_clients)
    FROM $fraud_report
)
