SELECT *, file_date > $transactions_watermark AS accepted
FROM $stage_transactions
QUALIFY row_number() OVER (
    PARTITION BY file_date, trans_id ORDER BY file_name DESC, line_no DESC
) = 1
