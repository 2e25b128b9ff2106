WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY card_num ORDER BY trans_date, trans_id) AS place
    FROM fct_transactions
    WHERE card_num IS NOT NULL
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY card_num ORDER BY place) AS island
    FROM numbered
    WHERE oper_result = 'REJECT'
), streaks AS (
    SELECT arg_min(trans_id, place) AS first_trans_id, card_num,
           min(trans_date) AS started_at, max(trans_date) AS ended_at, count(*) AS rejects,
           list(amt ORDER BY place) = list(DISTINCT amt ORDER BY amt DESC) AS amounts_fall,
           max(place) + 1 AS place
    FROM islands
    GROUP BY card_num, island
    HAVING count(*) >= 3
)
SELECT streaks.* EXCLUDE (place), trans_id AS next_trans_id, oper_result AS next_result
FROM streaks LEFT JOIN numbered USING (card_num, place)
