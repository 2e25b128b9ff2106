WITH no_history AS (FROM dim_terminals_hist LIMIT 0),
no_watermarks AS (FROM load_watermarks LIMIT 0)
FROM (
    WITH dim_terminals_hist AS (FROM no_history), load_watermarks AS (FROM no_watermarks)
    FROM $load_terminals
)
