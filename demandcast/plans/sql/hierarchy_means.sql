-- uses: sales
SELECT CASE grouping(channel_id, route_id) WHEN 0 THEN 'five_keys' WHEN 1 THEN 'depot_channel' ELSE 'depot' END
           AS match_level,
       depot_id, channel_id, route_id, client_id, product_id, count(*) AS demand_count, avg(demand) AS mean_demand
FROM sales
WHERE demand IS NOT NULL
GROUP BY GROUPING SETS ((depot_id, channel_id, route_id, client_id, product_id), (depot_id, channel_id), (depot_id))
