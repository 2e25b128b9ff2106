WITH delivered AS (
    SELECT 'transactions' AS feed, file_date FROM $stage_transactions
    UNION SELECT 'passport', file_date FROM $stage_blacklist
    UNION SELECT 'terminals', file_date FROM $stage_terminals
), calendar AS (
    SELECT feed, unnest(generate_series(
               CASE WHEN last_update = TIMESTAMP '1900-01-01' THEN min(file_date)
                    ELSE CAST(last_update AS DATE) + INTERVAL 1 DAY END,
               max(file_date), INTERVAL 1 DAY
           )) AS file_date
    FROM delivered JOIN $feed_watermarks USING (feed)
    GROUP BY feed, last_update
), missing AS (
    SELECT feed, CAST(file_date AS DATE) AS day,
           CAST(row_number() OVER (PARTITION BY feed ORDER BY file_date) AS INTEGER) AS place
    FROM (FROM calendar EXCEPT FROM delivered)
)
SELECT feed, min(day) AS first_missing, max(day) AS last_missing
FROM missing
GROUP BY feed, day - place
