-- uses: scoring_variants
SELECT * EXCLUDE (kind, variant)
FROM scoring_variants
WHERE kind = 'requested' AND variant = 'plain' AND client_count > 0
