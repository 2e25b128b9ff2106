-- Each success that directly follows two, three or four rejects, timed from the first of them.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY card_num ORDER BY trans_date, trans_id) AS place
    FROM fct_transactions
), wanted AS (
    SELECT *, unnest(range(place - rejects_needed, place)) AS reject_place
    FROM (SELECT *, unnest([2, 3, 4]) AS rejects_needed FROM numbered WHERE oper_result = 'SUCCESS')
)
SELECT s.trans_id, s.card_num, s.trans_date, rejects_needed, min(r.trans_date) AS first_reject_dt,
       (epoch_us(s.trans_date) - epoch_us(min(r.trans_date))) / 60e6 AS minutes_apart
FROM wanted s JOIN numbered r ON r.card_num = s.card_num AND r.place = s.reject_place
WHERE r.oper_result = 'REJECT'
GROUP BY s.trans_id, s.card_num, s.trans_date, rejects_needed
HAVING count(*) = rejects_needed
