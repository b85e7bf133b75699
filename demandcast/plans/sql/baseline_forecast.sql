-- uses: backoff_means
SELECT id, round_even(demand, 0)::BIGINT AS demand, match_level FROM backoff_means
