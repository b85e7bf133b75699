-- uses: training_set
-- One row per training row and feature: the value after filling, standardized, and scaled by the maximum.
WITH filled AS (
    SELECT row_id, feature, coalesce(avg(raw) OVER by_feature, 0) AS mean, coalesce(raw, mean) AS value
    FROM training_set UNPIVOT INCLUDE NULLS (raw FOR feature IN (
        client_count, lag1, lag2, lag3, lag4, sum_of_lag_features, sum_of_prior_demand, mean_of_prior_demand,
        product_client_pairs_freq, price, weight, pieces, weight_per_piece
    ))
    WINDOW by_feature AS (PARTITION BY feature)
)
SELECT row_id, feature, mean, IF(varies, (value - mean) / deviation, 0) AS standardized,
       coalesce(value / nullif(maximum, 0), 0) AS scaled
FROM filled JOIN (
    SELECT feature, stddev_pop(value) AS deviation, max(value) AS maximum, max(value) - min(value) > 1e-12 AS varies
    FROM filled GROUP BY feature
) USING (feature)
