WITH delivered AS (
    SELECT *, min(file_date) OVER id AS first_date
    FROM $daily_transactions
    WHERE accepted
    WINDOW id AS (PARTITION BY trans_id)
    QUALIFY file_date = max(file_date) OVER id
)
SELECT trans_id, d.trans_date, d.card_num, d.oper_type, d.amt, d.oper_result, d.terminal,
       coalesce(f.create_dt, first_date) AS create_dt,
       CASE WHEN f.create_dt IS NOT NULL OR file_date > first_date THEN file_date END AS update_dt
FROM delivered d LEFT JOIN fct_transactions f USING (trans_id)
UNION ALL
FROM fct_transactions ANTI JOIN delivered USING (trans_id)
