WITH winners AS $daily_transactions,
outcomes AS (
    SELECT line.file_date, line.trans_date, line.amt,
           CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN line.file_date <= $transactions_watermark THEN 'refused'
                WHEN winner.trans_id IS NULL THEN 'superseded'
                WHEN line.trans_id IN (SELECT trans_id FROM fct_transactions) OR EXISTS (
                    FROM winners earlier
                    WHERE earlier.accepted AND earlier.trans_id = line.trans_id
                      AND earlier.file_date < line.file_date
                ) THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM $parsed_transaction_lines line
    LEFT JOIN winners winner USING (file_name, line_no)
), days AS (
    SELECT DISTINCT file_date FROM $inbox_routing WHERE feed = 'transactions' AND status = 'routed'
)
SELECT file_date,
       count(outcome) AS data_lines,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'refused') AS refused,
       count(*) FILTER (outcome = 'superseded') AS superseded,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome IN ('inserted', 'updated') AND trans_date < file_date) AS late,
       CAST(coalesce(sum(amt) FILTER (outcome IN ('inserted', 'updated')), 0) AS DECIMAL(28, 2))
           AS loaded_amt
FROM days LEFT JOIN outcomes USING (file_date)
GROUP BY file_date
