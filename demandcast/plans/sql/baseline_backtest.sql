-- uses: sales
WITH known AS (
    SELECT * FROM sales WHERE week < 9
), scored AS (
    SELECT *, round_even(CASE WHEN five >= 0 THEN five WHEN two >= 0 THEN two ELSE coalesce(one, 0) END, 0) AS forecast
    FROM sales
    NATURAL LEFT JOIN (
        SELECT depot_id, channel_id, route_id, client_id, product_id, avg(demand) AS five FROM known GROUP BY ALL
    )
    NATURAL LEFT JOIN (SELECT depot_id, channel_id, avg(demand) AS two FROM known GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT depot_id, avg(demand) AS one FROM known GROUP BY ALL)
    WHERE week >= 9
)
SELECT CASE grouping(depot_id, channel_id, product_id)
           WHEN 3 THEN 'depot' WHEN 5 THEN 'channel' WHEN 6 THEN 'product' ELSE 'all' END AS breakdown,
       coalesce(depot_id, channel_id, product_id, 0) AS member_id,
       count(*) AS row_count, sqrt(avg((ln(1 + forecast) - log_demand) ** 2)) AS rmsle
FROM scored
WHERE demand > -1 AND forecast > -1
GROUP BY GROUPING SETS ((), (depot_id), (channel_id), (product_id))
HAVING count(*) > 0
