-- uses: sales
SELECT product_id, count(*) AS row_count, avg(demand) AS mean_demand, avg(units_sold) AS mean_sales
FROM sales
GROUP BY product_id
