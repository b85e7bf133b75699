-- uses: sales
-- The demands and unit prices of each well-supported series, as lists in order of week and arrival.
SELECT target_week, depot_id, channel_id, route_id, client_id, product_id,
       list(demand ORDER BY week, row_id) AS demands, list(unit_price ORDER BY week, row_id) AS prices
FROM (SELECT *, unnest([7, 8, 9]) AS target_week FROM sales)
WHERE demand IS NOT NULL AND week BETWEEN target_week - 4 AND target_week
GROUP BY ALL
HAVING count(*) > 2
