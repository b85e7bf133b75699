"""Shared model helpers for building SQL expressions and partitioning input for iterative fitting."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In each pass, sending a task's statistics costs about as much as processing this many rows. That overhead is
# balanced against the work per task at sqrt(row_count / _TASK_COST_IN_ROWS) tasks.
_TASK_COST_IN_ROWS = 10_000
_MAX_ROWS_PER_TASK = 4_000_000


def sql_double(value: float) -> str:
    """Format a finite number as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"


def sql_array(expressions: Iterable[str]) -> str:
    """Combine numeric SQL expressions into an array of doubles."""
    return f"CAST(array({', '.join(expressions)}) AS array<double>)"


def as_vector(expressions: Iterable[str]) -> Column:
    """Combine numeric SQL expressions into a dense vector for Spark ML."""
    return array_to_vector(F.expr(sql_array(expressions)))


def repartition_for_fitting(df: DataFrame, row_key: str = "row_id") -> DataFrame:
    """Repartition ``df`` into even partitions sized for iterative fitting, each sorted by ``row_key``.

    Spark ML samples by row position. This layout depends only on the data, so a given seed produces the same model
    on any cluster. It also ensures that a cached partition is recomputed identically after an executor failure.
    """
    row_count = df.count()
    num_partitions = 1 + max(
        math.isqrt(row_count // _TASK_COST_IN_ROWS), row_count // _MAX_ROWS_PER_TASK
    )
    return df.repartition(num_partitions, row_key).sortWithinPartitions(row_key)
