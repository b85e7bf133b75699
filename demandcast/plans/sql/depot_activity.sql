-- uses: depot_town_ids
SELECT depot_id, town_id, client_count
FROM depot_town_ids JOIN (
    SELECT town_id, count(*) AS client_count FROM sales_history JOIN depot_town_ids USING (depot_id) GROUP BY town_id
) USING (town_id)
