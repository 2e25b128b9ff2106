WITH settled AS (
    FROM fct_transactions WHERE oper_result = 'SUCCESS' AND (oper_type = 'PAYMENT' OR amt < 0)
)
SELECT r.trans_id, r.trans_date, card_num, terminal, r.amt,
       least(-r.amt, -sum(e.amt))::DECIMAL(18, 2) AS uncovered_amt
FROM settled r JOIN settled e USING (card_num, terminal)
WHERE r.amt < 0 AND (e.trans_date, e.trans_id) <= (r.trans_date, r.trans_id)
GROUP BY r.trans_id, r.trans_date, card_num, terminal, r.amt
HAVING sum(e.amt) < 0
