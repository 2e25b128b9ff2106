SELECT feed, business_key, coalesce(update_dt, create_dt) AS change_dt, create_dt, update_dt
FROM (
    SELECT 'cards' AS feed, card_num AS business_key, create_dt, update_dt FROM bank_cards
    UNION ALL SELECT 'accounts', account, create_dt, update_dt FROM bank_accounts
    UNION ALL SELECT 'clients', CAST(client_id AS VARCHAR), create_dt, update_dt FROM bank_clients
)
