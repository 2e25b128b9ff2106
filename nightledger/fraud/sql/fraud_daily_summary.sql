WITH events AS (
    SELECT *, CAST(event_dt AS DATE) AS event_day,
           CAST(min(event_dt) OVER (PARTITION BY event_type, passport) AS DATE) AS first_day
    FROM $fraud_report
)
SELECT event_day, event_type, count(*) AS report_rows, count(DISTINCT passport) AS passports,
       count(DISTINCT passport) FILTER (event_day = first_day) AS new_passports
FROM events
GROUP BY event_day, event_type
