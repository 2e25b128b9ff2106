SELECT 'cards' AS feed, card_num AS business_key, effective_from, effective_to, deleted_flg
FROM dim_cards_hist
UNION ALL
SELECT 'accounts', account, effective_from, effective_to, deleted_flg FROM dim_accounts_hist
UNION ALL
SELECT 'clients', CAST(client_id AS VARCHAR), effective_from, effective_to, deleted_flg
FROM dim_clients_hist
UNION ALL
SELECT 'terminals', terminal_id, effective_from, effective_to, deleted_flg FROM dim_terminals_hist
