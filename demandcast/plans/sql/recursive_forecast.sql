-- uses: sales
-- Each step carries a pair's whole past, and adds one forecast per request to it.
WITH RECURSIVE asked AS (
    SELECT product_id, client_id, week, count(*) AS requests,
           row_number() OVER (PARTITION BY product_id, client_id ORDER BY week) AS step
    FROM forecast_requests
    GROUP BY product_id, client_id, week
), steps AS (
    SELECT product_id, client_id, 0::BIGINT AS step, NULL::INT AS week, 0::DOUBLE AS lag1, 0::DOUBLE AS prior,
           0::DOUBLE AS demand, list({week: sales.week, demand: sales.demand}) AS past
    FROM (SELECT DISTINCT product_id, client_id FROM asked) LEFT JOIN sales USING (product_id, client_id)
    GROUP BY product_id, client_id
    UNION ALL
    SELECT product_id, client_id, step, week, lag1, prior, 0.25 * lag1 + 0.75 * prior,
           past || [{week: week, demand: 0.25 * lag1 + 0.75 * prior} FOR request IN range(requests)]
    FROM (
        SELECT asked.*, past,
               coalesce(list_median([sale.demand FOR sale IN past IF sale.week = asked.week - 1]), 0) AS lag1,
               coalesce(list_avg([sale.demand FOR sale IN past IF sale.week < asked.week]), 0) AS prior
        FROM steps JOIN asked
            ON (asked.product_id, asked.client_id, asked.step) = (steps.product_id, steps.client_id, steps.step + 1)
    )
)
SELECT id, week, lag1, prior AS mean_of_prior_demand, demand
FROM forecast_requests JOIN steps USING (product_id, client_id, week)
