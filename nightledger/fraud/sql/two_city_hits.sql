SELECT DISTINCT trans_id, card_num, trans_date FROM $city_conflicts WHERE minutes_apart < 60
