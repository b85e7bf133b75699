-- uses: sales
-- Each step carries a pair's whole past, and with feedback adds one forecast per request to it.
WITH RECURSIVE asked AS (
    SELECT product_id, client_id, week, count(*) AS requests,
           row_number() OVER (PARTITION BY product_id, client_id ORDER BY week) AS step
    FROM sales
    WHERE week BETWEEN 7 AND 9
    GROUP BY product_id, client_id, week
), steps AS (
    SELECT unnest([true, false]) AS feedback, product_id, client_id, 0::BIGINT AS step, NULL::INT AS week,
           0::DOUBLE AS forecast, list({week: known.week, demand: known.demand}) AS past
    FROM (SELECT DISTINCT product_id, client_id FROM asked)
    LEFT JOIN (SELECT * FROM sales WHERE week <= 6) AS known USING (product_id, client_id)
    GROUP BY product_id, client_id
    UNION ALL
    SELECT feedback, product_id, client_id, step, week, forecast,
           past || [{week: week, demand: forecast} FOR request IN range(IF(feedback, requests, 0))]
    FROM (
        SELECT asked.*, feedback, past,
               0.25 * coalesce(list_median([sale.demand FOR sale IN past IF sale.week = asked.week - 1]), 0)
               + 0.75 * coalesce(list_avg([sale.demand FOR sale IN past]), 0) AS forecast
        FROM steps JOIN asked
            ON (asked.product_id, asked.client_id, asked.step) = (steps.product_id, steps.client_id, steps.step + 1)
    )
)
SELECT feedback, week, count(*) AS row_count, sqrt(avg((ln(1 + greatest(forecast, 0)) - log_demand) ** 2)) AS rmsle
FROM sales JOIN steps USING (product_id, client_id, week)
WHERE demand > -1
GROUP BY feedback, week
