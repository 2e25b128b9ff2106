-- Needs loaded(id, state, effective_to, deleted_flg)
-- and bank(id, state, place, create_dt, update_dt).
WITH live AS (
    FROM loaded WHERE deleted_flg = 'N' AND effective_to = TIMESTAMP '2999-12-31'
), newest AS (
    SELECT id, state, coalesce(update_dt, create_dt) AS change_dt
    FROM bank
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_dt DESC, place DESC) = 1
)
SELECT DISTINCT CAST(id AS VARCHAR) AS business_key,
       CASE WHEN change_dt IS NULL THEN 'missing_in_source'
            WHEN deleted_flg IS NULL THEN 'missing_in_history'
            ELSE 'differs' END AS status,
       change_dt
FROM live FULL JOIN newest USING (id)
WHERE live.state IS DISTINCT FROM newest.state
