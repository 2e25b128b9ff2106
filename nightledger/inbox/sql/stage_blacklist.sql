SELECT * EXCLUDE (reason) FROM $parsed_blacklist_rows WHERE reason IS NULL
