SELECT event_dt, passport, fio, phone, '4' AS event_type, report_dt
FROM $holder_breaches JOIN $probing_hits USING (trans_id)
