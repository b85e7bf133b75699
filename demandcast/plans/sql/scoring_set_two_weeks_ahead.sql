-- uses: scoring_variants
SELECT * EXCLUDE (kind, variant, lag1)
FROM scoring_variants
WHERE kind = 'requested' AND variant = 'two_ahead' AND week = 11 AND client_count > 0
