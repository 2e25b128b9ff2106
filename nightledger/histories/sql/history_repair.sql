WITH points AS (
    SELECT *, struct_pack(last_name, first_name, patronymic, date_of_birth, passport_num,
                          passport_valid_to, phone, deleted_flg) AS state
    FROM dim_clients_hist
    QUALIFY row_number() OVER (
        PARTITION BY client_id, effective_from
        ORDER BY last_name DESC NULLS LAST, first_name DESC NULLS LAST, patronymic DESC NULLS LAST,
                 date_of_birth DESC NULLS LAST, passport_num DESC NULLS LAST,
                 passport_valid_to DESC NULLS LAST, phone DESC NULLS LAST, deleted_flg DESC
    ) = 1
), changes AS (
    FROM points
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY client_id ORDER BY effective_from)
)
SELECT * EXCLUDE (state) REPLACE (
    lead(effective_from - INTERVAL 1 SECOND, 1, TIMESTAMP '2999-12-31')
        OVER (PARTITION BY client_id ORDER BY effective_from) AS effective_to
)
FROM changes
