SELECT trans_id, trans_date, card_num, terminal_id, terminal_type, terminal_city,
       terminal_address, deleted_flg
FROM fct_transactions JOIN dim_terminals_hist ON terminal = terminal_id
WHERE trans_date BETWEEN effective_from AND effective_to
