SELECT trans_id, card_num, trans_date,
       count(*) OVER recent AS operations,
       count(*) FILTER (oper_result = 'REJECT') OVER recent AS rejects,
       CAST(sum(amt) OVER recent AS DECIMAL(28, 2)) AS total_amt
FROM fct_transactions
WHERE card_num IS NOT NULL
WINDOW recent AS (
    PARTITION BY card_num ORDER BY epoch_us(trans_date)
    RANGE BETWEEN 1199999999 PRECEDING AND CURRENT ROW
)
QUALIFY operations > 3
