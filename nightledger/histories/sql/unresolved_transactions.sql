WITH with_card AS (
    SELECT trans_id, trans_date, account
    FROM fct_transactions t JOIN dim_cards_hist c ON t.card_num = trim(c.card_num, ' ')
    WHERE trans_date BETWEEN effective_from AND effective_to
), with_account AS (
    SELECT trans_id
    FROM with_card JOIN dim_accounts_hist USING (account)
    WHERE trans_date BETWEEN effective_from AND effective_to
), gaps AS (
    SELECT trans_id,
           CASE WHEN trans_id IN (SELECT trans_id FROM $transactions_with_holder) THEN NULL
                WHEN card_num IS NULL THEN 'no_card'
                WHEN card_num NOT IN (SELECT trim(card_num, ' ') FROM dim_cards_hist)
                    THEN 'unknown_card'
                WHEN trans_id NOT IN (SELECT trans_id FROM with_card) THEN 'card_not_covered'
                WHEN trans_id NOT IN (FROM with_account) THEN 'account_not_covered'
                ELSE 'client_not_covered' END AS holder_gap,
           CASE WHEN trans_id IN (SELECT trans_id FROM $transactions_with_terminal) THEN NULL
                WHEN terminal IS NULL THEN 'no_terminal'
                WHEN terminal NOT IN (SELECT terminal_id FROM dim_terminals_hist)
                    THEN 'unknown_terminal'
                ELSE 'terminal_not_covered' END AS terminal_gap
    FROM fct_transactions
)
FROM gaps WHERE holder_gap IS NOT NULL OR terminal_gap IS NOT NULL
