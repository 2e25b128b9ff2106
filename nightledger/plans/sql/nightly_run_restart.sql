SELECT * EXCLUDE (key_count) FROM $loaded_table_counts
UNION ALL
SELECT 'rep_fraud', count(*), NULL, NULL, NULL FROM $nightly_run
