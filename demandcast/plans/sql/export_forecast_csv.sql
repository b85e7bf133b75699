-- uses: backoff_means
SELECT 1::BIGINT AS line_no, 'id,demand' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY id), id || ',' || (round_even(round(demand * 1e4, 7), 0)::BIGINT * 0.0001)
FROM backoff_means
