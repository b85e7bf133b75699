-- uses: sales, depot_town_ids
WITH known AS (
    SELECT * REPLACE (as_of AS week) FROM (SELECT *, unnest([7, 8, 9]) AS as_of FROM sales) AS copies
    WHERE copies.week < as_of
), towns AS (
    SELECT week, town_id, count(*) AS client_count FROM known JOIN depot_town_ids USING (depot_id) GROUP BY ALL
), prices AS (
    SELECT week, product_id, coalesce(avg(unit_price), avg(avg(unit_price)) OVER (PARTITION BY week)) AS price
    FROM known JOIN product_catalog USING (product_id)
    GROUP BY week, product_id
)
SELECT row_id, week, depot_id, product_id, coalesce(client_count, 0) AS client_count,
       round_even(round(price * 1e9) / 1e5, 0) / 1e4 AS price
FROM sales
LEFT JOIN depot_town_ids USING (depot_id)
LEFT JOIN towns USING (week, town_id)
LEFT JOIN prices USING (week, product_id)
WHERE week BETWEEN 7 AND 9
