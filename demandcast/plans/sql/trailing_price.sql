-- uses: trailing_series
SELECT * EXCLUDE (own), coalesce(own, avg(own) OVER (PARTITION BY target_week)) AS price, own IS NULL AS is_filled
FROM (
    SELECT * EXCLUDE (demands, prices),
           IF(list_count(prices[:-2]) = len(prices) - 1, list_avg(prices[:-2]), NULL) AS own
    FROM trailing_series
)
