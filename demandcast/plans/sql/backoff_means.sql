-- uses: sales
SELECT id, week, depot_id, channel_id, route_id, client_id, product_id,
       CASE WHEN five >= 0 THEN five WHEN two >= 0 THEN two ELSE coalesce(one, 0) END AS demand,
       CASE WHEN five >= 0 THEN 'five_keys' WHEN two >= 0 THEN 'depot_channel'
            WHEN one IS NOT NULL THEN 'depot' ELSE 'default' END AS match_level
FROM forecast_requests
NATURAL LEFT JOIN (
    SELECT depot_id, channel_id, route_id, client_id, product_id, avg(demand) AS five FROM sales GROUP BY ALL
)
NATURAL LEFT JOIN (SELECT depot_id, channel_id, avg(demand) AS two FROM sales GROUP BY ALL)
NATURAL LEFT JOIN (SELECT depot_id, avg(demand) AS one FROM sales GROUP BY ALL)
