-- uses: sales
SELECT week, count(*) AS row_count, (sum(count(*)) OVER (ORDER BY week))::BIGINT AS rows_so_far,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold, coalesce(sum(demand), 0) AS demand
FROM sales
GROUP BY week
