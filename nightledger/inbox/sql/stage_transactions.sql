SELECT * EXCLUDE (reason) FROM $parsed_transaction_lines WHERE reason IS NULL
