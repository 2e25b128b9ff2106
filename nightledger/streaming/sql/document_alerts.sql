WITH breaches AS $holder_breaches
SELECT trans_id, '1' AS event_type, client_id, event_dt FROM breaches WHERE invalid_passport
UNION
SELECT trans_id, '2', client_id, event_dt FROM breaches WHERE expired_contract
