"""Sampling, validation splits and fold assignment.

Randomness comes from hashing the seed and a unique row key, so results are deterministic regardless of
row order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.operators.ordering import get_value_at_rank

_RESOLUTION = 2**32


def sample_exactly(
    df: DataFrame, fraction: float, seed: int, row_key: str = "row_id"
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounded down, without replacement."""
    return df.filter(
        _lowest_hash_condition(
            df, _seeded_hash("sample", seed, row_key), fraction, math.floor
        )
    )


def split_exactly(
    df: DataFrame, valid_fraction: float, seed: int, row_key: str = "row_id"
) -> DataFrame:
    """Add the validation set flag ``is_valid``, true for exactly ``valid_fraction`` of the rows, rounded up."""
    return df.withColumn(
        "is_valid",
        _lowest_hash_condition(
            df, _seeded_hash("split", seed, row_key), valid_fraction, math.ceil
        ),
    )


def random_holdout_condition(
    valid_fraction: float, seed: int, row_key: str = "row_id"
) -> Column:
    """Return a condition matching about ``valid_fraction`` of the rows. It is evaluated per row, with no extra scan."""
    return F.pmod(_seeded_hash("split", seed, row_key), F.lit(_RESOLUTION)) < int(
        _to_fraction(valid_fraction) * _RESOLUTION
    )


def time_holdout_condition(holdout_week: int) -> Column:
    """Return a condition matching ``holdout_week`` and later weeks. A value of 0 disables the holdout."""
    return F.col("week") >= holdout_week if holdout_week else F.lit(False)


def random_fold(num_folds: int, seed: int, row_key: str = "row_id") -> Column:
    """Return a fold number uniformly distributed from 1 to ``num_folds``."""
    return (F.pmod(_seeded_hash("fold", seed, row_key), F.lit(num_folds)) + 1).cast(
        "int"
    )


def _seeded_hash(salt: str, seed: int, row_key: str) -> Column:
    # The salt keeps a sample and a split with the same seed independent of each other.
    return F.xxhash64(F.lit(f"{salt}:{seed}"), row_key)


def _lowest_hash_condition(
    df: DataFrame,
    row_hash: Column,
    fraction: float,
    round_fn: Callable[[Fraction], int],
) -> Column:
    exact_fraction = _to_fraction(fraction)
    cutoff = get_value_at_rank(
        df, row_hash, lambda total: round_fn(total * exact_fraction)
    )
    return F.lit(False) if cutoff is None else row_hash <= cutoff


def _to_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}.")
    return Fraction(str(fraction))
