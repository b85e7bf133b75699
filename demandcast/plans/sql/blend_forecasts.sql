-- uses: baseline_forecast, recursive_forecast
SELECT id, a.demand AS baseline_demand, b.demand AS recursive_demand, (a.demand + b.demand) / 2 AS demand
FROM baseline_forecast AS a JOIN recursive_forecast AS b USING (id)
