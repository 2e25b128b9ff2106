SELECT trans_id, card_num, trans_date, first_reject_dt
FROM $successes_after_rejects
WHERE rejects_needed = 3 AND minutes_apart < 20
