-- uses: trailing_demand_stats, trailing_price, product_means, product_reach
SELECT target_week, depot_id, channel_id, route_id, client_id, product_id,
       past_min, past_max, past_mean, past_std, trend, last_week, price,
       mean_demand, mean_sales, depot_num, channel_num, route_num, client_num, target
FROM trailing_demand_stats
JOIN trailing_price USING (target_week, depot_id, channel_id, route_id, client_id, product_id)
JOIN product_means USING (product_id)
JOIN product_reach USING (product_id)
