WITH settings AS (
    SELECT '3' AS event_type, unnest([15, 30, 60, 120]) AS limit_minutes, 0 AS rejects_needed
    UNION ALL
    SELECT '4', limit_minutes, unnest([2, 3, 4]) FROM (SELECT unnest([10, 20, 40]) AS limit_minutes)
), candidates AS (
    SELECT '3' AS event_type, 0 AS rejects_needed, trans_id, card_num,
           min(minutes_apart) AS minutes_apart
    FROM $city_conflicts
    GROUP BY trans_id, card_num
    UNION ALL
    SELECT '4', rejects_needed, trans_id, card_num, minutes_apart FROM $successes_after_rejects
)
SELECT s.event_type, s.limit_minutes, s.rejects_needed,
       count(trans_id) AS flagged, count(DISTINCT card_num) AS cards
FROM settings s
LEFT JOIN candidates c
    ON c.event_type = s.event_type AND c.rejects_needed = s.rejects_needed
   AND c.minutes_apart < s.limit_minutes
GROUP BY ALL
