-- uses: weekly_pair_demand
SELECT * EXCLUDE (mean_log_demand) FROM weekly_pair_demand
