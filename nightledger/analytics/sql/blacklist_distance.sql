WITH RECURSIVE links AS $client_links,
reached(client_id, hops, nearest_listed) USING KEY (client_id) AS (
    SELECT DISTINCT client_id, 0, client_id
    FROM dim_clients_hist SEMI JOIN fct_passport_blacklist USING (passport_num)
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_listed)
    FROM reached JOIN links USING (client_id)
    WHERE other NOT IN (SELECT client_id FROM recurring.reached)
    GROUP BY other
)
FROM reached
