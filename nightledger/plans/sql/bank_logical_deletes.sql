WITH stored AS (
    FROM $history_rows ANTI JOIN $bank_rows USING (feed, business_key) WHERE feed <> 'terminals'
), gone AS (
    SELECT feed, business_key
    FROM stored
    GROUP BY feed, business_key
    HAVING bool_or(deleted_flg = 'N' AND effective_to = TIMESTAMP '2999-12-31')
       AND max(effective_from) < TIMESTAMP '2024-03-15'
)
SELECT feed, business_key, effective_from,
       CASE WHEN effective_to = TIMESTAMP '2999-12-31' THEN TIMESTAMP '2024-03-14 23:59:59'
            ELSE effective_to END AS effective_to,
       deleted_flg
FROM stored JOIN gone USING (feed, business_key)
UNION ALL
SELECT feed, business_key, TIMESTAMP '2024-03-15', TIMESTAMP '2999-12-31', 'Y' FROM gone
