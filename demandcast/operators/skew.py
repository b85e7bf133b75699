"""Data skew handling, mainly for joins where one key, such as a walk-in account, dominates a table."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.session import repartition_if_large, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.demandcast.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 10 * 2**20

# Sample 1% of rows, so a key needs at least about 2,000 rows to be considered hot.
_SAMPLE_ONE_IN = 100
_MIN_SAMPLED_ROWS = 20

# Salt buckets hash to arbitrary partitions, so they must be much smaller than a partition to balance the load.
_SALT_BUCKETS_PER_PARTITION = 8

# Minimum ratio of table size to key set size for prefiltering to be worthwhile.
_PREFILTER_MIN_SIZE_RATIO = 20

# Both in bytes: Spark's smallest file split, and the smallest partition worth the task startup overhead.
_MIN_FILE_SPLIT_BYTES = 4 * 2**20
_MIN_PARTITION_ROWS = 200_000


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of integer key columns that would overload a task if shuffled to a single partition.

    ``pieces_by_hash`` maps each hot key's hash to its number of salt buckets. Marking a key as hot only affects
    partitioning, so hash collisions and sampling errors cannot drop or alter rows. ``row_count`` is the total
    number of rows, hot or not, estimated from the sample.
    """

    columns: tuple[str, ...]
    pieces_by_hash: Mapping[int, int]
    row_count: int = 0

    @classmethod
    def find(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        *,
        parts: int | None = None,
        row_key: str | None = None,
    ) -> HotKeys:
        """Detect keys that fill more than half of one of ``parts`` equal partitions (at most ``2 * parts`` keys).

        With a ``row_key``, the result is independent of how ``df`` is ordered or partitioned.
        """
        parts = parts or get_shuffle_partitions(df.sparkSession)
        if row_key:
            sampled = df.filter(
                f"pmod(xxhash64('hot', {row_key}), {_SAMPLE_ONE_IN}) = 0"
            )
        else:
            sampled = df.selectExpr(*columns).sample(1 / _SAMPLE_ONE_IN, seed=0)
        counts = (
            sampled.selectExpr(f"{_key_hash(columns)} AS key").rollup("key").count()
        )
        top_counts = dict(
            counts.filter(f"count >= {_MIN_SAMPLED_ROWS}")
            .orderBy(F.desc("count"))
            .take(2 * parts + 1)
        )
        total = top_counts.pop(None, 0)
        # Each distinct bucket count adds a per-row check, so round the counts up to a power of four.
        buckets_by_hash = {
            key: 4
            ** math.ceil(
                math.log(_SALT_BUCKETS_PER_PARTITION * parts * count / total, 4)
            )
            for key, count in top_counts.items()
            if 2 * parts * count > total
        }
        return cls(tuple(columns), buckets_by_hash, total * _SAMPLE_ONE_IN)

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    @property
    def matches(self) -> Column:
        """Whether a row's key is hot."""
        return F.expr(self._is_among(self.pieces_by_hash) if self else "false")

    @property
    def pieces(self) -> Column:
        """The number of salt buckets for a row's key: proportional to its row count if hot, otherwise 1."""
        when_clauses = [
            f"WHEN {self._is_among(key for key, n in self.pieces_by_hash.items() if n == count)} THEN {count}"
            for count in sorted(set(self.pieces_by_hash.values()))
        ]
        return F.expr(f"CASE {' '.join(when_clauses)} ELSE 1 END" if self else "1")

    def piece_of(self, row_key: str) -> Column:
        """Return a row's salt bucket. It is derived from ``row_key``, so it is deterministic across task retries."""
        return F.pmod(F.xxhash64(row_key), self.pieces).cast("int")

    def _is_among(self, hashes: Iterable[int]) -> str:
        return f"{_key_hash(self.columns)} IN ({', '.join(f'{key}L' for key in sorted(hashes))})"


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    row_key: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``table``, salting hot keys by ``row_key`` to distribute their rows across tasks.

    Only ``table`` rows with hot keys are replicated. ``how`` must be a join type that drops unmatched ``table`` rows.
    """
    # df follows the table's partitioning. If df were repartitioned itself, Spark would push a semi join below that.
    if not hot_keys:
        return df.join(
            repartition_if_large(table, on, hot_keys.row_count), list(on), how
        )
    salt_col = "_piece"
    while salt_col in map(str.lower, df.columns + table.columns):
        salt_col += "_"
    replicated = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), hot_keys.pieces - 1))
    )
    replicated = repartition_if_large(replicated, [*on, salt_col], hot_keys.row_count)
    return (
        df.withColumn(salt_col, hot_keys.piece_of(row_key))
        .join(replicated, [*on, salt_col], how)
        .drop(salt_col)
    )


def aggregate_with_skew_handling(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Aggregate by potentially high-cardinality keys, with a bounded number of groups per task.

    Rows with hot keys are partially aggregated before the shuffle.
    """
    hot_keys = HotKeys.find(df, keys)
    non_hot = (
        repartition_if_large(df.filter(~hot_keys.matches), keys, hot_keys.row_count)
        .groupBy(*keys)
        .agg(agg_expr)
    )
    return (
        non_hot.unionByName(df.filter(hot_keys.matches).groupBy(*keys).agg(agg_expr))
        if hot_keys
        else non_hot
    )


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for a table. For a stored table, this is based on its files."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame, fan_out: int = 1) -> bool:
    """Check whether the table is within the session's broadcast size limit.

    The optimizer's estimate ignores rows added by an explode, so pass ``fan_out`` for an exploded table.
    """
    limit = table.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return fan_out * estimate_size_in_bytes(table) <= int(limit)


def measured(table: DataFrame) -> DataFrame:
    """Materialize a derived lookup table to get its actual size, unless its estimate already fits a broadcast."""
    return table if fits_broadcast(table) else materialize(table)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work, only if the table is too small to be read by every core."""
    size_bytes = estimate_size_in_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_PARTITION_ROWS)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 + size_bytes // _MIN_FILE_SPLIT_BYTES
        else df
    )


def prefilter_by_keys(
    table: DataFrame, df: DataFrame, on: Sequence[str], fan_out: int = 1
) -> DataFrame:
    """If ``df`` is small, filter ``table`` to the join keys in ``df`` to avoid shuffling unmatched rows."""
    keys = df.selectExpr(*on).distinct()
    if fits_broadcast(keys, fan_out) and estimate_size_in_bytes(
        table
    ) > _PREFILTER_MIN_SIZE_RATIO * fan_out * estimate_size_in_bytes(keys):
        return table.join(F.broadcast(keys), list(on), "left_semi")
    return table


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    row_key: str,
    how: str = "left",
    *,
    like: DataFrame | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Join ``df`` to a table with unique keys, using a broadcast join if it is small and a salted join otherwise.

    If ``df`` is expensive to compute, pass ``like``, a cheaper table with the same keys, for hot key detection.
    If ``df`` was exploded, ``fan_out`` is the number of rows generated per source row.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(on), how)
    keys_df = df if like is None else like
    return salted_join(
        df,
        prefilter_by_keys(table, keys_df, on, fan_out),
        on,
        HotKeys.find(keys_df, on),
        row_key,
        how,
    )


def _key_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'bigint({name})' for name in columns)})"
