WITH passports AS (
    SELECT passport, count(DISTINCT event_type) AS rules_broken,
           count(DISTINCT (event_dt, event_type)) AS event_count,
           min(event_dt) AS first_event, max(event_dt) AS last_event
    FROM $fraud_report
    WHERE passport IS NOT NULL
    GROUP BY passport
)
SELECT row_number() OVER (ORDER BY rules_broken DESC, event_count DESC, passport) AS place, *
FROM passports
QUALIFY place <= 100
