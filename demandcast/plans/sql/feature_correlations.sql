-- uses: training_values
SELECT a.feature AS feature_a, b.feature AS feature_b, avg(a.standardized * b.standardized) AS correlation
FROM training_values AS a JOIN training_values AS b USING (row_id)
GROUP BY ALL
