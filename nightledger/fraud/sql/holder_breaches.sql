-- Each transaction and holder, in the report's terms, with the outcome of the two document rules.
SELECT trans_id, client_id, trans_date AS event_dt, passport_num AS passport, fio, phone,
       TIMESTAMP '2024-03-01' AS report_dt,
       (listed IS NOT NULL OR passport_valid_to < trans_date) IS TRUE AS invalid_passport,
       (valid_to < trans_date) IS TRUE AS expired_contract
FROM $transactions_with_holder
LEFT JOIN (SELECT DISTINCT passport_num, true AS listed FROM fct_passport_blacklist)
    USING (passport_num)
