-- uses: scoring_variants
SELECT * EXCLUDE (kind, variant) FROM scoring_variants WHERE kind = 'fed_back' AND variant = 'plain' AND week = 11
