SELECT terminal, count(*) AS transaction_count,
       count(*) FILTER (oper_result = 'REJECT') AS rejects,
       count(*) FILTER (two_cities) AS two_city_hits,
       count(*) FILTER (amount_probing) AS probing_hits,
       count(DISTINCT card_num) FILTER (two_cities OR amount_probing) AS flagged_cards,
       count(*) FILTER (two_cities OR amount_probing) / count(*) AS flagged_share
FROM $pattern_flags
WHERE terminal IS NOT NULL
GROUP BY terminal
