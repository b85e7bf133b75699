"""DataFrame transformations. Missing measures must be represented as null, not NaN."""
