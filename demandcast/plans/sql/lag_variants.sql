-- uses: sales, extend_history
-- Lag features of sold and requested cells under every option, by joining each cell to all earlier sales.
WITH cells AS (
    SELECT 'sold' AS kind, product_id, client_id, week, count(*) AS freq FROM sales GROUP BY ALL
    UNION ALL
    SELECT kind, product_id, client_id, week, count(*)
    FROM (SELECT *, unnest(['requested', 'fed_back']) AS kind FROM forecast_requests) GROUP BY ALL
), earlier AS (
    SELECT cell.*, cell.week - past.week AS age,
           IF(variant = 'log', ln(1 + CASE WHEN past.demand > -1 THEN past.demand END), past.demand) AS value
    FROM (SELECT *, unnest(['plain', 'log', 'two_ahead']) AS variant FROM cells) AS cell
    LEFT JOIN extend_history AS past
        ON past.product_id = cell.product_id AND past.client_id = cell.client_id
        AND past.week <= cell.week - IF(variant = 'two_ahead', 2, 1)
        AND (past.origin = 'forecast') <= (kind = 'fed_back')
), lags AS (
    SELECT kind, variant, product_id, client_id, week, freq,
           coalesce(IF(variant = 'log', avg(value) FILTER (age = 1), median(value) FILTER (age = 1)), 0) AS lag1,
           coalesce(IF(variant = 'log', avg(value) FILTER (age = 2), median(value) FILTER (age = 2)), 0) AS lag2,
           coalesce(IF(variant = 'log', avg(value) FILTER (age = 3), median(value) FILTER (age = 3)), 0) AS lag3,
           coalesce(IF(variant = 'log', avg(value) FILTER (age = 4), median(value) FILTER (age = 4)), 0) AS lag4,
           coalesce(sum(value), 0) AS sum_of_prior_demand, coalesce(avg(value), 0) AS mean_of_prior_demand
    FROM earlier
    GROUP BY kind, variant, product_id, client_id, week, freq
)
SELECT kind, variant, product_id, client_id, week, lag1, lag2, lag3, lag4,
       lag1 + lag2 + lag3 + lag4 AS sum_of_lag_features, sum_of_prior_demand, mean_of_prior_demand,
       freq AS product_client_pairs_freq
FROM lags
