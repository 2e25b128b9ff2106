WITH days AS (
    SELECT feed, file_date, count(*) AS file_count, last_update,
           feed = 'passport' OR file_date > last_update AS accepted
    FROM $inbox_routing JOIN $feed_watermarks USING (feed)
    WHERE status = 'routed'
    GROUP BY feed, file_date, last_update
)
SELECT *,
       CASE WHEN accepted THEN row_number() OVER (PARTITION BY feed, accepted ORDER BY file_date)
       END AS load_order
FROM days
