WITH cells AS (
    SELECT client_id, effective_from AS changed_at,
           unnest(['last_name', 'first_name', 'patronymic', 'date_of_birth', 'passport_num',
                   'passport_valid_to', 'phone']) AS attribute_name,
           unnest([last_name, first_name, patronymic, CAST(date_of_birth AS VARCHAR), passport_num,
                   CAST(passport_valid_to AS VARCHAR), phone]) AS exact
    FROM $history_repair
), shown AS (
    SELECT *, CASE WHEN attribute_name = 'passport_valid_to' THEN left(exact, 19) ELSE exact END
                  AS new_value
    FROM cells
)
SELECT client_id, changed_at, attribute_name, lag(new_value) OVER w AS old_value, new_value
FROM shown
WINDOW w AS (PARTITION BY client_id, attribute_name ORDER BY changed_at)
QUALIFY row_number() OVER w > 1 AND exact IS DISTINCT FROM lag(exact) OVER w
