-- uses: backoff_means, depot_activity, product_dimension
SELECT week, match_level, count(*) AS requests,
       count(*) FILTER (client_id NOT IN (SELECT client_id FROM sales_history)) AS new_client,
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM sales_history)) AS new_product,
       count(*) FILTER (was_sold IS NULL) AS new_pair,
       count(*) FILTER (depot_id NOT IN (SELECT depot_id FROM depot_activity)) AS no_activity,
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM product_dimension)) AS no_attributes
FROM backoff_means
LEFT JOIN (SELECT DISTINCT product_id, client_id, true AS was_sold FROM sales_history) USING (product_id, client_id)
GROUP BY week, match_level
