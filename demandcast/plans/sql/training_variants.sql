-- uses: sales, lag_variants, depot_activity, product_dimension
SELECT variant, row_id, week, depot_id, channel_id, route_id, client_id, product_id, demand, client_count,
       lag1, lag2, lag3, lag4, sum_of_lag_features, sum_of_prior_demand, mean_of_prior_demand,
       product_client_pairs_freq, price, weight, pieces, weight_per_piece, brand
FROM sales
JOIN lag_variants USING (product_id, client_id, week)
JOIN depot_activity USING (depot_id)
LEFT JOIN product_dimension USING (product_id)
WHERE kind = 'sold' AND week BETWEEN 7 AND 9
