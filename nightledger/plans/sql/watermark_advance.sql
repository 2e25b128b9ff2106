WITH seen AS (
    SELECT feed, change_dt FROM $bank_rows
    UNION ALL SELECT 'transactions', file_date FROM $stage_transactions
    UNION ALL SELECT 'passport', file_date FROM $stage_blacklist
    UNION ALL SELECT 'terminals', file_date FROM $stage_terminals
)
SELECT feed, last_update AS old_watermark, max(change_dt) AS newest_seen,
       greatest(last_update, max(change_dt)) AS new_watermark
FROM $feed_watermarks LEFT JOIN seen USING (feed)
GROUP BY feed, last_update
