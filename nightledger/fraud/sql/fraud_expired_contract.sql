SELECT event_dt, passport, fio, phone, '2' AS event_type, report_dt
FROM $holder_breaches
WHERE expired_contract
