SELECT trans_id,
       concat_ws(',',
           CASE WHEN a.trans_date IS DISTINCT FROM b.trans_date THEN 'trans_date' END,
           CASE WHEN a.card_num IS DISTINCT FROM b.card_num THEN 'card_num' END,
           CASE WHEN a.oper_type IS DISTINCT FROM b.oper_type THEN 'oper_type' END,
           CASE WHEN a.amt IS DISTINCT FROM b.amt THEN 'amt' END,
           CASE WHEN a.oper_result IS DISTINCT FROM b.oper_result THEN 'oper_result' END,
           CASE WHEN a.terminal IS DISTINCT FROM b.terminal THEN 'terminal' END
       ) AS changed_fields,
       CAST(b.amt AS DECIMAL(27, 2)) - a.amt AS amt_change,
       b.update_dt
FROM fct_transactions a JOIN $load_transactions b USING (trans_id)
WHERE changed_fields <> ''
