WITH previous_run AS $fraud_report
FROM previous_run
UNION ALL
FROM $nightly_run later
WHERE NOT EXISTS (
    FROM previous_run
    WHERE event_dt = later.event_dt AND event_type = later.event_type
      AND passport IS NOT DISTINCT FROM later.passport
)
