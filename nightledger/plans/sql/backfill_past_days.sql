WITH delivered AS (
    SELECT *, min(file_date) OVER id AS first_date
    FROM $daily_transactions
    WHERE NOT accepted
    WINDOW id AS (PARTITION BY trans_id)
    QUALIFY file_date = max(file_date) OVER id
), written AS (
    SELECT trans_id, d.trans_date, d.card_num, d.oper_type, d.amt, d.oper_result, d.terminal,
           coalesce(f.create_dt, first_date) AS create_dt,
           CASE WHEN f.create_dt IS NOT NULL OR file_date > first_date
                THEN file_date END AS update_dt
    FROM delivered d LEFT JOIN fct_transactions f USING (trans_id)
    WHERE f.create_dt IS NULL
       OR file_date >= coalesce(f.update_dt, f.create_dt)
          AND (d.trans_date, d.card_num, d.oper_type, d.amt, d.oper_result, d.terminal)
              IS DISTINCT FROM
              (f.trans_date, f.card_num, f.oper_type, f.amt, f.oper_result, f.terminal)
)
FROM written
UNION ALL
FROM fct_transactions ANTI JOIN written USING (trans_id)
