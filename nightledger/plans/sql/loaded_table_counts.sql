WITH counts(feed, table_name, row_count, key_count, updated_rows, open_rows) AS (
    SELECT 'transactions', 'fct_transactions', count(*), count(DISTINCT trans_id),
           count(update_dt), CAST(NULL AS BIGINT)
    FROM $load_transactions
    UNION ALL
    SELECT 'passport', 'fct_passport_blacklist', count(*), count(DISTINCT passport_num),
           count(update_dt), NULL
    FROM $load_passport_blacklist
    UNION ALL
    SELECT 'terminals', 'dim_terminals_hist', count(*), count(DISTINCT terminal_id),
           NULL, count(*) FILTER (effective_to = TIMESTAMP '2999-12-31')
    FROM $load_terminals
    UNION ALL
    SELECT 'cards', 'dim_cards_hist', count(*), count(DISTINCT card_num),
           NULL, count(*) FILTER (effective_to = TIMESTAMP '2999-12-31')
    FROM $load_cards
    UNION ALL
    SELECT 'accounts', 'dim_accounts_hist', count(*), count(DISTINCT account),
           NULL, count(*) FILTER (effective_to = TIMESTAMP '2999-12-31')
    FROM $load_accounts
    UNION ALL
    SELECT 'clients', 'dim_clients_hist', count(*), count(DISTINCT client_id),
           NULL, count(*) FILTER (effective_to = TIMESTAMP '2999-12-31')
    FROM $load_clients
)
SELECT counts.* EXCLUDE (feed), new_watermark AS last_update
FROM counts JOIN $watermark_advance USING (feed)
