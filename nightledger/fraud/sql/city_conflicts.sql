-- Every pair of a card's sightings in different cities less than two hours apart.
WITH sightings AS (
    SELECT DISTINCT trans_id, terminal_city AS city, card_num, trans_date
    FROM $transactions_with_terminal
)
SELECT one.*, other.trans_id AS other_trans_id, other.city AS other_city,
       other.trans_date AS other_trans_date,
       abs(epoch_us(one.trans_date) - epoch_us(other.trans_date)) / 60e6 AS minutes_apart
FROM sightings one JOIN sightings other USING (card_num)
WHERE one.city <> other.city
  AND other.trans_date > one.trans_date - INTERVAL 2 HOUR
  AND other.trans_date < one.trans_date + INTERVAL 2 HOUR
