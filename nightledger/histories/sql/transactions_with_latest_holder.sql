WITH cards AS (
    SELECT trim(card_num, ' ') AS card, effective_from, max(account) AS account
    FROM dim_cards_hist GROUP BY ALL
), accounts AS (
    SELECT account, effective_from, max(client) AS client FROM dim_accounts_hist GROUP BY ALL
), clients AS (
    SELECT client_id, effective_from, max(passport_num) AS passport_num
    FROM dim_clients_hist GROUP BY ALL
)
SELECT trans_id, trans_date, c.account, a.client AS client_id, p.passport_num
FROM fct_transactions t
ASOF LEFT JOIN cards c ON c.card = t.card_num AND t.trans_date >= c.effective_from
ASOF LEFT JOIN accounts a ON a.account = c.account AND t.trans_date >= a.effective_from
ASOF LEFT JOIN clients p ON p.client_id = a.client AND t.trans_date >= p.effective_from
