SELECT DISTINCT event_dt, passport, fio, phone, '1' AS event_type, report_dt
FROM $holder_breaches
WHERE invalid_passport
