WITH entries AS (
    SELECT passport_num, min(entry_dt) AS entry_dt FROM fct_passport_blacklist GROUP BY passport_num
), used AS (
    SELECT *, entry_dt IS NULL OR trans_date >= entry_dt AS since
    FROM (SELECT DISTINCT trans_id, passport_num FROM $transactions_with_holder)
    JOIN entries USING (passport_num)
    JOIN fct_transactions USING (trans_id)
)
SELECT passport_num, entry_dt,
       count(*) FILTER (NOT since) AS before_entry,
       count(*) FILTER (since) AS since_entry,
       CAST(coalesce(sum(amt) FILTER (since AND oper_result = 'SUCCESS'), 0) AS DECIMAL(28, 2))
           AS success_amt_since,
       max(trans_date) AS last_trans_date
FROM used
GROUP BY passport_num, entry_dt
