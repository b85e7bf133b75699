-- uses: sales
SELECT product_id, client_id, week, count(*) AS row_count, count(demand) AS demand_count,
       coalesce(sum(demand), 0) AS demand_sum, median(demand) AS median_demand, avg(log_demand) AS mean_log_demand
FROM sales
GROUP BY ALL
