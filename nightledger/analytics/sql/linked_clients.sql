WITH RECURSIVE links AS $client_links,
reached(client_id, origin) AS (
    SELECT client_id, client_id FROM dim_clients_hist
    UNION
    SELECT other, origin FROM reached JOIN links USING (client_id) WHERE origin < other
)
SELECT client_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY client_id
