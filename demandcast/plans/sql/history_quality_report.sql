-- uses: arrivals, depot_town_ids
SELECT week, count(*) AS row_count,
       count(*) FILTER (demand IS NULL) AS missing_demand,
       count(*) FILTER (demand < 0) AS negative_demand,
       count(*) FILTER (unit_price IS NULL) AS no_unit_price,
       count(*) FILTER (town_id IS NULL) AS no_town,
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM product_catalog)) AS no_product,
       count(*) - count(DISTINCT (depot_id, channel_id, route_id, client_id, product_id, units_sold, sales_amount,
                                  units_returned, returns_amount, demand)) AS repeated_rows,
       count(*) FILTER (is_late) AS late_rows
FROM arrivals LEFT JOIN depot_town_ids USING (depot_id)
GROUP BY week
