-- uses: scoring_set, training_values
WITH filled AS (
    SELECT id, week, feature, coalesce(raw, mean, 0) AS value
    FROM scoring_set UNPIVOT INCLUDE NULLS (raw FOR feature IN (
        client_count, lag1, lag2, lag3, lag4, sum_of_lag_features, sum_of_prior_demand, mean_of_prior_demand,
        product_client_pairs_freq, price, weight, pieces, weight_per_piece
    ))
    LEFT JOIN (SELECT feature, any_value(mean) AS mean FROM training_values GROUP BY feature) USING (feature)
), standardized AS (
    SELECT id, week, feature, IF(
        min(value) OVER own < max(value) OVER own,
        (value - avg(value) OVER own) / (stddev_pop(value) OVER own + 1e-5),
        0
    ) AS value
    FROM filled
    WINDOW own AS (PARTITION BY week, feature)
)
SELECT * FROM standardized PIVOT (any_value(value) FOR feature IN (
    client_count, lag1, lag2, lag3, lag4, sum_of_lag_features, sum_of_prior_demand, mean_of_prior_demand,
    product_client_pairs_freq, price, weight, pieces, weight_per_piece
))
