WITH charges AS (FROM fct_transactions WHERE oper_result = 'SUCCESS')
SELECT b.trans_id, b.trans_date, card_num, b.terminal, b.oper_type, amt,
       a.trans_id AS earlier_trans_id, a.trans_date AS earlier_trans_date
FROM charges a JOIN charges b USING (card_num, amt)
WHERE a.terminal IS NOT DISTINCT FROM b.terminal
  AND a.oper_type IS NOT DISTINCT FROM b.oper_type
  AND (a.trans_date, a.trans_id) < (b.trans_date, b.trans_id)
  AND a.trans_date > b.trans_date - INTERVAL 1 MINUTE
QUALIFY row_number() OVER (PARTITION BY b.trans_id ORDER BY a.trans_date DESC, a.trans_id DESC) = 1
