SELECT 'cards' AS feed, card_num AS id, struct_pack(account) AS state,
       rank() OVER (ORDER BY account NULLS FIRST) AS place, create_dt, update_dt
FROM bank_cards
