WITH listings AS (
    SELECT terminal_id, file_date,
           struct_pack(terminal_type, terminal_city, terminal_address) AS state
    FROM $stage_terminals
    WHERE file_date > (SELECT last_update FROM $feed_watermarks WHERE feed = 'terminals')
), stored AS (
    SELECT *, struct_pack(terminal_type, terminal_city, terminal_address) AS state,
           effective_to = TIMESTAMP '2999-12-31' AS is_open
    FROM dim_terminals_hist
), live AS (
    SELECT terminal_id, struct_pack(terminal_type, terminal_city, terminal_address) AS live_state
    FROM $live_terminals
), grid AS (
    SELECT terminal_id, file_date
    FROM (SELECT terminal_id FROM listings UNION SELECT terminal_id FROM stored) AS known,
         (SELECT DISTINCT file_date FROM listings)
    WHERE NOT EXISTS (
        FROM stored WHERE stored.terminal_id = known.terminal_id AND effective_from >= file_date
    )
), days AS (
    SELECT terminal_id, file_date, state, live_state,
           CASE WHEN listings.terminal_id IS NULL THEN 'Y' ELSE 'N' END AS flag,
           CASE WHEN listings.terminal_id IS NULL THEN live.terminal_id IS NOT NULL
                ELSE NOT EXISTS (
                    FROM stored
                    WHERE stored.terminal_id = grid.terminal_id AND is_open AND deleted_flg = 'N'
                      AND stored.state IS NOT DISTINCT FROM listings.state
                ) END AS contradicts_stored
    FROM grid LEFT JOIN listings USING (terminal_id, file_date) LEFT JOIN live USING (terminal_id)
), added AS (
    SELECT terminal_id, file_date, flag,
           bool_or(contradicts_stored) OVER (
               w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS changed_before,
           CASE WHEN changed_before THEN last_value(state IGNORE NULLS) OVER w
                ELSE coalesce(state, live_state) END AS shown
    FROM days
    WINDOW w AS (PARTITION BY terminal_id ORDER BY file_date)
    QUALIFY CASE WHEN changed_before THEN state IS DISTINCT FROM lag(state) OVER w
                 ELSE contradicts_stored END
)
SELECT terminal_id, unnest(state), effective_from,
       coalesce((
           SELECT min(file_date) - INTERVAL 1 SECOND FROM added
           WHERE is_open AND added.terminal_id = stored.terminal_id
       ), effective_to) AS effective_to,
       deleted_flg
FROM stored
UNION ALL
SELECT terminal_id, unnest(shown), file_date,
       lead(file_date - INTERVAL 1 SECOND, 1, TIMESTAMP '2999-12-31')
           OVER (PARTITION BY terminal_id ORDER BY file_date),
       flag
FROM added
