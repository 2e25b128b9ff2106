WITH old_events AS (SELECT event_dt, passport, event_type FROM $fraud_report),
new_events AS (SELECT event_dt, passport, event_type FROM $nightly_run)
SELECT *, 'added' AS change_type FROM (FROM new_events EXCEPT FROM old_events)
UNION ALL
SELECT *, 'withdrawn' FROM (FROM old_events EXCEPT FROM new_events)
