-- uses: lag_variants, depot_activity, product_dimension
SELECT kind, variant, id, week, depot_id, channel_id, route_id, client_id, product_id,
       coalesce(client_count, 0) AS client_count,
       lag1, lag2, lag3, lag4, sum_of_lag_features, sum_of_prior_demand, mean_of_prior_demand,
       product_client_pairs_freq, price, weight, pieces, weight_per_piece, brand
FROM forecast_requests
JOIN lag_variants USING (product_id, client_id, week)
LEFT JOIN depot_activity USING (depot_id)
LEFT JOIN product_dimension USING (product_id)
WHERE week IN (10, 11)
