SELECT product_id, count(DISTINCT depot_id) AS depot_num, count(DISTINCT channel_id) AS channel_num,
       count(DISTINCT route_id) AS route_num, count(DISTINCT client_id) AS client_num
FROM sales_history
GROUP BY product_id
