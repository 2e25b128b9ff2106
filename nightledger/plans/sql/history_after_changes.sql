-- Needs history(id, state, effective_from, effective_to, deleted_flg)
-- and source(feed, id, state, place, create_dt, update_dt).
-- A state is a struct of the attributes, and place ranks states with nulls lowest.
WITH changes AS (
    SELECT id, state, coalesce(update_dt, create_dt) AS changed
    FROM source JOIN $feed_watermarks USING (feed)
    WHERE (changed > last_update OR last_update = TIMESTAMP '1900-01-01')
      AND NOT EXISTS (
          FROM history
          WHERE history.id = source.id AND effective_from >= coalesce(update_dt, create_dt)
      )
    QUALIFY row_number() OVER (PARTITION BY id, changed ORDER BY place DESC) = 1
), novel AS (
    FROM changes
    WHERE NOT EXISTS (
        FROM history
        WHERE history.id = changes.id AND history.state IS NOT DISTINCT FROM changes.state
          AND effective_to = TIMESTAMP '2999-12-31' AND deleted_flg = 'N'
    )
), added AS (
    FROM changes
    WHERE changed >= (SELECT min(changed) FROM novel WHERE novel.id = changes.id)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed)
)
SELECT id, unnest(state), effective_from,
       coalesce((
           SELECT min(changed) - INTERVAL 1 SECOND FROM added
           WHERE added.id = history.id AND effective_to = TIMESTAMP '2999-12-31'
       ), effective_to) AS effective_to,
       deleted_flg
FROM history
UNION ALL
SELECT id, unnest(state), changed,
       lead(changed - INTERVAL 1 SECOND, 1, TIMESTAMP '2999-12-31')
           OVER (PARTITION BY id ORDER BY changed),
       'N'
FROM added
