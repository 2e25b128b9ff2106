SELECT event_dt, passport, fio, phone, '3' AS event_type, report_dt
FROM $holder_breaches JOIN $two_city_hits USING (trans_id)
