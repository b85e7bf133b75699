-- uses: sales
SELECT product_id, count(*) AS row_count, count(unit_price) AS priced_rows, avg(unit_price) AS price
FROM sales
GROUP BY product_id
