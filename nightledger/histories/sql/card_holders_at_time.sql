SELECT DISTINCT trim(card_num, ' ') AS card_num, account, valid_to, client_id, passport_num,
       passport_valid_to, phone
FROM dim_cards_hist c
JOIN dim_accounts_hist a USING (account)
JOIN dim_clients_hist p ON client = client_id
WHERE (c.deleted_flg, a.deleted_flg, p.deleted_flg) = ('N', 'N', 'N')
  AND TIMESTAMP '2024-02-01 12:00:00' BETWEEN c.effective_from AND c.effective_to
  AND TIMESTAMP '2024-02-01 12:00:00' BETWEEN a.effective_from AND a.effective_to
  AND TIMESTAMP '2024-02-01 12:00:00' BETWEEN p.effective_from AND p.effective_to
