FROM $fraud_invalid_passport
UNION ALL FROM $fraud_expired_contract
UNION ALL FROM $fraud_two_cities
UNION ALL FROM $fraud_amount_probing
