-- uses: sales
WITH known AS (
    SELECT * REPLACE (as_of AS week), as_of - copies.week AS age
    FROM (SELECT *, unnest([7, 8, 9]) AS as_of FROM sales WHERE demand > -1) AS copies
    WHERE copies.week < as_of
), forecasts AS (
    SELECT week, log_demand, unnest(['backoff', 'constant', 'last_week', 'prior_mean']) AS forecaster, unnest([
        round_even(CASE WHEN five >= 0 THEN five WHEN two >= 0 THEN two ELSE one END, 0), overall, last_week, prior_mean
    ]) AS forecast
    FROM sales
    NATURAL LEFT JOIN (
        SELECT week, depot_id, channel_id, route_id, client_id, product_id, avg(demand) AS five FROM known GROUP BY ALL
    )
    NATURAL LEFT JOIN (SELECT week, depot_id, channel_id, avg(demand) AS two FROM known GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT week, depot_id, avg(demand) AS one FROM known GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT week, exp(avg(log_demand)) - 1 AS overall FROM known GROUP BY ALL)
    NATURAL LEFT JOIN (
        SELECT week, product_id, client_id, median(demand) FILTER (age = 1) AS last_week, avg(demand) AS prior_mean
        FROM known GROUP BY ALL
    )
    WHERE week BETWEEN 7 AND 9 AND demand > -1
), errors AS (
    SELECT week, forecaster, count(*) AS row_count,
           sqrt(avg((ln(1 + greatest(coalesce(forecast, 0), 0)) - log_demand) ** 2)) AS rmsle
    FROM forecasts
    GROUP BY week, forecaster
)
SELECT *, row_number() OVER (PARTITION BY week ORDER BY rmsle, forecaster) = 1 AS is_best FROM errors
