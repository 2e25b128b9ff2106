SELECT *,
       trans_id IN (SELECT trans_id FROM $two_city_hits) AS two_cities,
       trans_id IN (SELECT trans_id FROM $probing_hits) AS amount_probing
FROM fct_transactions
