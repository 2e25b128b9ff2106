SELECT trans_id, trans_date, card_num,
       count(client_id) > 0 AS has_holder,
       coalesce(bool_or(invalid_passport), false) AS invalid_passport,
       coalesce(bool_or(expired_contract), false) AS expired_contract,
       two_cities, amount_probing
FROM $pattern_flags LEFT JOIN $holder_breaches USING (trans_id)
GROUP BY trans_id, trans_date, card_num, two_cities, amount_probing
