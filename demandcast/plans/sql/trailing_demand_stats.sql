-- uses: trailing_series
SELECT * EXCLUDE (demands, prices), len(demands) AS row_count,
       list_min(demands[:-2]) AS past_min, list_max(demands[:-2]) AS past_max,
       list_avg(demands[:-2]) AS past_mean, list_stddev_pop(demands[:-2]) AS past_std,
       demands[-1] / nullif(demands[1], 0) - 1 AS trend, demands[-2] AS last_week, demands[-1] AS target
FROM trailing_series
