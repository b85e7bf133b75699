-- uses: sales
WITH asked AS (
    SELECT id, [
        IF(depot_id IN (SELECT depot_id FROM sales), depot_id, NULL),
        IF(channel_id IN (SELECT channel_id FROM sales), channel_id, NULL),
        IF(route_id IN (SELECT route_id FROM sales), route_id, NULL),
        IF(client_id IN (SELECT client_id FROM sales), client_id, NULL),
        IF(product_id IN (SELECT product_id FROM sales), product_id, NULL)
    ] AS used
    FROM forecast_requests
), means AS (
    SELECT [depot_id, channel_id, route_id, client_id, product_id] AS used,
           count(demand) AS matched_rows, avg(demand) AS demand
    FROM sales
    GROUP BY CUBE (depot_id, channel_id, route_id, client_id, product_id)
)
SELECT id, list_count(asked.used)::INT AS keys_used, coalesce(matched_rows, 0) AS matched_rows, demand
FROM asked LEFT JOIN means ON asked.used::VARCHAR = means.used::VARCHAR
