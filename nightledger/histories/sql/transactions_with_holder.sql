SELECT t.trans_id, t.trans_date, t.card_num, a.account, a.valid_to, p.client_id,
       concat(p.last_name, ' ', p.first_name, ' ', p.patronymic) AS fio,
       p.passport_num, p.passport_valid_to, p.phone
FROM dim_clients_hist p
JOIN dim_accounts_hist a ON a.client = p.client_id
JOIN dim_cards_hist c USING (account)
JOIN fct_transactions t ON t.card_num = trim(c.card_num, ' ')
WHERE t.trans_date >= greatest(p.effective_from, a.effective_from, c.effective_from)
  AND t.trans_date <= p.effective_to
  AND t.trans_date <= a.effective_to
  AND t.trans_date <= c.effective_to
