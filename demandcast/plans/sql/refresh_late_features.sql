-- uses: arrivals, pair_lag_features
SELECT * FROM (
    SELECT product_id, client_id, week, bool_and(is_late) AS is_new
    FROM arrivals
    GROUP BY product_id, client_id, week
    QUALIFY bool_or(bool_or(is_late)) OVER (PARTITION BY product_id, client_id ORDER BY week)
) JOIN pair_lag_features USING (product_id, client_id, week)
