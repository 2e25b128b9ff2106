SELECT a.client_id, b.client_id AS other
FROM dim_clients_hist a JOIN dim_clients_hist b USING (passport_num)
UNION
SELECT a.client_id, b.client_id FROM dim_clients_hist a JOIN dim_clients_hist b USING (phone)
