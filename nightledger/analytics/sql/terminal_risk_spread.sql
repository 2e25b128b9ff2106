WITH RECURSIVE edges AS MATERIALIZED (
    SELECT DISTINCT card_num, terminal,
           CAST(card_num IN (SELECT card_num FROM $probing_hits) AS DOUBLE) AS mark
    FROM fct_transactions
    WHERE card_num IS NOT NULL AND terminal IS NOT NULL
), scores(iteration, terminal, risk) AS (
    SELECT 1, terminal, avg(mark) FROM edges GROUP BY terminal
    UNION ALL
    SELECT iteration + 1, terminal, avg(score)
    FROM (
        SELECT iteration, terminal,
               0.15 * mark + 0.85 * avg(risk) OVER (PARTITION BY card_num) AS score
        FROM scores JOIN edges USING (terminal)
        WHERE iteration < 10
    )
    GROUP BY iteration, terminal
)
SELECT terminal, count(*) AS cards, count(*) FILTER (mark = 1) AS marked_cards, max(risk) AS risk
FROM scores JOIN edges USING (terminal)
WHERE iteration = 10
GROUP BY terminal
