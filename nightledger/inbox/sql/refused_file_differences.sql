SELECT file_date, trans_id,
       CASE WHEN f.create_dt IS NULL THEN 'not_stored' ELSE 'differs' END AS status,
       d.amt, f.amt AS stored_amt
FROM $daily_transactions d LEFT JOIN fct_transactions f USING (trans_id)
WHERE NOT accepted
  AND (d.trans_date, d.card_num, d.oper_type, d.amt, d.oper_result, d.terminal) IS DISTINCT FROM
      (f.trans_date, f.card_num, f.oper_type, f.amt, f.oper_result, f.terminal)
