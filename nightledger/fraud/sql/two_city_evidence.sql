SELECT * EXCLUDE (minutes_apart)
FROM $city_conflicts
WHERE minutes_apart < 60
QUALIFY row_number() OVER (
    PARTITION BY trans_id, city ORDER BY minutes_apart, other_trans_id, other_city
) = 1
