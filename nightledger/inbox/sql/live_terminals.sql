FROM dim_terminals_hist
WHERE deleted_flg = 'N' AND effective_to = TIMESTAMP '2999-12-31'
QUALIFY row_number() OVER (
    PARTITION BY terminal_id
    ORDER BY effective_from DESC, terminal_type DESC NULLS LAST, terminal_city DESC NULLS LAST,
             terminal_address DESC NULLS LAST
) = 1
