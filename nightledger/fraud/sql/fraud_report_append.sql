WITH january AS (FROM fct_transactions WHERE create_dt < TIMESTAMP '2024-02-01'),
first_run AS (
    SELECT * REPLACE (TIMESTAMP '2024-02-01' AS report_dt)
    FROM (WITH fct_transactions AS (FROM january) FROM $fraud_report)
)
FROM first_run
UNION ALL
FROM $fraud_report later
WHERE NOT EXISTS (
    FROM first_run
    WHERE event_dt = later.event_dt AND event_type = later.event_type
      AND passport IS NOT DISTINCT FROM later.passport
)
