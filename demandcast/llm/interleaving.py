"""Shard a corpus by proportional stratified interleaving, using only DataFrame operations.

The rows of each source are ordered by a seeded hash and spaced evenly between 0 and 1. Sorting all rows by that
fraction interleaves the sources proportionally, so any contiguous range, including each shard and each part of
a shard, has the same source distribution as the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.llm.rows import column, enumerate_occurrences, join_by_row_key


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one row.

    The result depends only on the rows and the seed, not on input order or partitioning. A null source is treated
    as a separate source, and other nulls have no effect. Duplicate rows are placed independently. If there are
    fewer rows than shards, some shards are empty.

    Ranks are computed on keys only, in range buckets of about the square root of the row count, so no single task
    processes a whole source or shard. The full rows are shuffled once.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_keys = materialize(
        enumerate_occurrences(
            docs, id_col, stratum=F.struct(column(source_col).alias("source"))
        )
    )
    n_rows = max(row_keys.count(), 1)
    n_buckets = math.isqrt(n_rows)

    randomized = row_keys.withColumn(
        "fraction", _uniform_hash(seed, "key", "occurrence")
    )
    # Give each source a random offset; otherwise all single-row sources would end up in the middle shard.
    fraction = (F.col("rank") + _uniform_hash(seed, "stratum")) / F.col("rows")
    interleaved = _with_rank(randomized, ["stratum"], n_buckets).select(
        "key", "occurrence", fraction.alias("fraction")
    )
    assignments = (
        _with_rank(materialize(interleaved), [], n_buckets)
        .withColumn("shard", F.expr(f"rank * {n_shards} div {n_rows}"))
        .withColumn(
            "slot", F.expr(f"rank - (shard * {n_rows} + {n_shards - 1}) div {n_shards}")
        )
    )
    return join_by_row_key(
        docs, id_col, assignments.select("key", F.col("shard").cast("int"), "slot")
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned by shard, with file names in slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.mode("errorifexists").partitionBy("shard").parquet(path)


def _uniform_hash(seed: int, *cols: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / 2.0**53


def _with_rank(
    df: DataFrame, partition_cols: Sequence[str], n_buckets: int
) -> DataFrame:
    """Add a zero-based ``rank`` by ``fraction`` within each group, and the group's row count as ``rows``."""
    bucketed = df.withColumn("band", F.floor(F.col("fraction") * n_buckets))
    bucket_cols = [*partition_cols, "band"]
    group_window = Window.partitionBy(*partition_cols)
    offset = F.sum("count").over(group_window.orderBy("band")) - F.col("count")
    bucket_sizes = bucketed.groupBy(*bucket_cols).count()
    offsets = bucket_sizes.select(
        *bucket_cols,
        offset.alias("before"),
        F.sum("count").over(group_window).alias("rows"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("fraction", "key", "occurrence")
    )
    return bucketed.join(offsets, bucket_cols).withColumn(
        "rank", F.col("before") + row_number - 1
    )
