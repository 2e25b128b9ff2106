WITH history AS (
    SELECT *, card_num AS id, struct_pack(account) AS state FROM dim_cards_hist
), source AS $card_changes
SELECT * RENAME (id AS card_num) FROM $history_after_changes
