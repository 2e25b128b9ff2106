WITH chains AS (
    SELECT DISTINCT trim(card_num, ' ') AS card_num, account, valid_to, client_id, passport_num,
           passport_valid_to,
           greatest(c.effective_from, a.effective_from, p.effective_from) AS effective_from,
           least(c.effective_to, a.effective_to, p.effective_to) AS effective_to
    FROM dim_cards_hist c
    JOIN dim_accounts_hist a USING (account)
    JOIN dim_clients_hist p ON client = client_id
    WHERE c.effective_to IS NOT NULL AND a.effective_to IS NOT NULL AND p.effective_to IS NOT NULL
)
FROM chains WHERE effective_from <= effective_to
