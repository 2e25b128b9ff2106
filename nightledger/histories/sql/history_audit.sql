WITH pairs AS (
    SELECT *, lag(effective_to) OVER (
        PARTITION BY feed, business_key ORDER BY effective_from, effective_to NULLS LAST
    ) AS earlier_end
    FROM $history_rows
)
SELECT feed, business_key,
       count(*) AS versions,
       count(*) FILTER (effective_to = TIMESTAMP '2999-12-31') AS open_versions,
       count(*) FILTER (effective_to IS NULL) AS null_ends,
       count(*) FILTER (effective_to < effective_from) AS inverted,
       count(*) FILTER (effective_from <= earlier_end) AS overlap_count,
       count(*) FILTER (effective_from > earlier_end + INTERVAL 1 SECOND) AS gap_count
FROM pairs
GROUP BY feed, business_key
HAVING open_versions <> 1 OR greatest(null_ends, inverted, overlap_count, gap_count) > 0
