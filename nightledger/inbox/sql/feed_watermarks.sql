SELECT feed, coalesce(last_update, TIMESTAMP '1900-01-01') AS last_update
FROM (VALUES ('transactions'), ('passport'), ('terminals'), ('cards'), ('accounts'), ('clients'))
     AS feeds(feed)
LEFT JOIN load_watermarks USING (feed)
