-- uses: training_set, scoring_variants
WITH observed AS (
    SELECT week, feature, value::DOUBLE AS value
    FROM (
        SELECT * REPLACE (NULL AS week) FROM training_set
        UNION ALL BY NAME
        SELECT * FROM scoring_variants WHERE kind = 'requested' AND variant = 'plain'
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (
        client_count, lag1, lag2, lag3, lag4, sum_of_lag_features, sum_of_prior_demand, mean_of_prior_demand,
        product_client_pairs_freq, price, weight, pieces, weight_per_piece
    ))
), ascending AS (
    SELECT feature, list(value ORDER BY value NULLS LAST) AS sorted, count(value) AS n
    FROM observed WHERE week IS NULL GROUP BY feature
), deciles AS (
    SELECT feature, [sorted[(k * n + 9) // 10] FOR k IN range(1, 10) IF n > 0] AS edges FROM ascending
), binned AS (
    SELECT week, feature, edges, list(IF(value IS NULL, 10, len([e FOR e IN edges IF value - e > 1e-6]))) AS bins
    FROM observed JOIN deciles USING (feature)
    GROUP BY week, feature, edges
), counted AS (
    SELECT *, [len([own FOR own IN bins IF own = number]) FOR number IN range(11)] AS counts FROM binned
), shared AS (
    SELECT *, [greatest(size / len(bins), 1e-4) FOR size IN counts] AS shares FROM counted
)
SELECT q.week, feature, p.edges, p.counts AS training_counts, q.counts AS request_counts,
       list_sum([(q.shares[i] - p.shares[i]) * ln(q.shares[i] / p.shares[i]) FOR i IN range(1, 12)]) AS drift
FROM shared AS p JOIN shared AS q USING (feature)
WHERE p.week IS NULL AND q.week IS NOT NULL
