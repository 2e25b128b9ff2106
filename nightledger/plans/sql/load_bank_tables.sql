WITH written AS (
    SELECT 'cards' AS feed, effective_to FROM $load_cards
    UNION ALL SELECT 'accounts', effective_to FROM $load_accounts
    UNION ALL SELECT 'clients', effective_to FROM $load_clients
), extracted AS $bank_incremental_extract,
stored AS $history_rows
SELECT feed,
       (SELECT count(*) FROM extracted WHERE feed = moved.feed) AS extracted_rows,
       (SELECT count(*) FROM written WHERE feed = moved.feed) AS history_rows,
       (SELECT count(*) FROM written WHERE feed = moved.feed)
           - (SELECT count(*) FROM stored WHERE feed = moved.feed) AS versions_added,
       (SELECT count(*) FROM written
        WHERE feed = moved.feed AND effective_to = TIMESTAMP '2999-12-31') AS open_rows,
       new_watermark AS last_update
FROM $watermark_advance moved
WHERE feed IN ('cards', 'accounts', 'clients')
