WITH points AS (
    FROM (
        SELECT account, valid_to, client, effective_from, deleted_flg, false AS from_bank
        FROM dim_accounts_hist
        UNION ALL
        SELECT account, valid_to, client, coalesce(update_dt, create_dt), 'N', true
        FROM bank_accounts
    )
    QUALIFY row_number() OVER (
        PARTITION BY account, effective_from
        ORDER BY from_bank DESC, valid_to DESC NULLS LAST, client DESC NULLS LAST, deleted_flg DESC
    ) = 1
), changes AS (
    FROM points
    QUALIFY (valid_to, client, deleted_flg) IS DISTINCT FROM
            lag((valid_to, client, deleted_flg)) OVER (PARTITION BY account ORDER BY effective_from)
)
SELECT account, valid_to, client, effective_from,
       lead(effective_from - INTERVAL 1 SECOND, 1, TIMESTAMP '2999-12-31')
           OVER (PARTITION BY account ORDER BY effective_from) AS effective_to,
       deleted_flg
FROM changes
