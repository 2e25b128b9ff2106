SELECT terminal, count(*) AS transaction_count, count(DISTINCT card_num) AS cards,
       CAST(coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0) AS DECIMAL(28, 2))
           AS success_amt,
       min(trans_date) AS first_trans_date, max(trans_date) AS last_trans_date
FROM fct_transactions
WHERE trans_id IN (SELECT trans_id FROM $transactions_with_terminal WHERE deleted_flg = 'Y')
GROUP BY terminal
