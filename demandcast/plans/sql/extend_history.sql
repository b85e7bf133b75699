-- uses: sales, backoff_means
SELECT 'observed' AS origin, row_id AS origin_id, week, depot_id, channel_id, route_id, client_id, product_id, demand
FROM sales
UNION ALL
SELECT 'forecast', id, week, depot_id, channel_id, route_id, client_id, product_id, demand
FROM backoff_means
WHERE week = 10
