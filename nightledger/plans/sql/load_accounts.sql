WITH history AS (
    SELECT *, account AS id, struct_pack(valid_to, client) AS state FROM dim_accounts_hist
), source AS $account_changes
SELECT * RENAME (id AS account) FROM $history_after_changes
