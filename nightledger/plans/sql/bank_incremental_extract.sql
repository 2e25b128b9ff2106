SELECT * EXCLUDE (last_update)
FROM $bank_rows JOIN $feed_watermarks USING (feed)
WHERE change_dt > last_update OR last_update = TIMESTAMP '1900-01-01'
