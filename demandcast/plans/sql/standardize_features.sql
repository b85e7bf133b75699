-- uses: training_values
SELECT * FROM (SELECT row_id, feature, standardized FROM training_values)
PIVOT (any_value(standardized) FOR feature IN (
    client_count, lag1, lag2, lag3, lag4, sum_of_lag_features, sum_of_prior_demand, mean_of_prior_demand,
    product_client_pairs_freq, price, weight, pieces, weight_per_piece
))
