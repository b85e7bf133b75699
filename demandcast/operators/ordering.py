"""Global ranks and row numbers, computed without moving the data to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.operators.skew import fits_broadcast, measured

_HISTOGRAM_BITS = 13


def add_row_numbers(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``row_no``, a consecutive 1-based row number ordered by the ``order_by`` columns."""
    sorted_df = df.orderBy(*order_by).withColumn("_range", F.spark_partition_id())
    return number_sorted_runs(sorted_df, ["_range"]).select(*df.columns, "row_no")


def number_sorted_runs(
    df: DataFrame, run_keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Number rows that are already in sorted runs, each contained in a single partition.

    ``run_keys`` identify and order the runs. ``row_no`` restarts at 1 for each group of the ``within``
    columns, and ``group_no`` numbers those groups. The rows are not re-sorted: only the run lengths, one per
    file split or partition, go through a cumulative sum.
    """
    keys = [*within, *run_keys]
    indexed = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    run_stats = indexed.groupBy(*keys).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_length")
    )
    last_row_no = F.sum("_length").over(Window.partitionBy(*within).orderBy(*run_keys))
    group_no = F.dense_rank().over(Window.orderBy(*within)) if within else F.lit(1)
    offset = last_row_no - F.col("_length") - F.col("_first") + 1
    offsets = measured(
        run_stats.select(
            *keys, group_no.cast("bigint").alias("group_no"), offset.alias("_offset")
        )
    )
    joined = indexed.join(
        F.broadcast(offsets) if fits_broadcast(offsets) else offsets, keys
    )
    return joined.withColumn("row_no", F.col("_place") + F.col("_offset")).drop(
        "_place", "_offset"
    )


def get_values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int]) -> list:
    """Return the values of ``column`` at the given 1-based ranks, in ascending order."""
    if not ranks:
        return []
    matched = add_row_numbers(df.select(column), [column]).filter(
        F.col("row_no").isin(*ranks)
    )
    return sorted(row[column] for row in matched.collect())


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return the exact quantiles that split each numeric column into ``num_bins`` bins.

    For n non-null values, these are the values at ranks ``ceil(k * n / num_bins)``, for k from 1 to ``num_bins - 1``.
    Value counts are pre-aggregated before the shuffle and range-partitioned. Running totals are computed within
    and across partitions, so no task sorts a whole column.
    """
    values = df.select(*(F.col(name).cast("double") for name in columns)).unpivot(
        [], list(columns), "name", "value"
    )
    counts = values.filter("value IS NOT NULL").groupBy("name", "value").count()
    partitioned = materialize(
        counts.repartitionByRange("name", "value").withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    offsets = partitioned.groupBy("name", "range_no").agg(
        F.expr(
            "sum(sum(count)) OVER (PARTITION BY name ORDER BY range_no) - sum(count) AS before"
        ),
        F.expr("sum(sum(count)) OVER (PARTITION BY name) AS total"),
    )
    cumulative_expr = "before + sum(count) OVER (PARTITION BY name, range_no ORDER BY value) AS through"
    quantile_count_expr = f"least(through * {num_bins} div total, {num_bins - 1}) - (through - count) * {num_bins} div total AS reached"
    candidates = (
        partitioned.join(offsets, ["name", "range_no"])
        .selectExpr("*", cumulative_expr)
        .selectExpr("name", "value", quantile_count_expr)
    )
    quantiles: dict[str, list[float]] = {name: [] for name in columns}
    for name, value, quantile_count in sorted(
        candidates.filter("reached > 0").collect()
    ):
        quantiles[name] += [value] * quantile_count
    return quantiles


def get_value_at_rank(
    df: DataFrame, value: Column, rank_fn: Callable[[int], int]
) -> int | None:
    """Return the exact k-th smallest ``value`` (a bigint), where k is ``rank_fn(row count)``, or None if k is 0.

    Each pass builds a histogram of about 8,000 buckets and narrows the search to the bucket containing the rank.
    A trillion rows take four scans of one column, and no input row is shuffled or sorted.
    """
    values = df.select(value.alias("value"))
    low, high, rank = -(2**63), 2**63 - 1, None
    while True:
        shift = max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        buckets = sorted(
            values.filter(F.col("value").between(low, high))
            .groupBy(F.shiftright("value", shift))
            .agg(F.min("value"), F.max("value"), F.count("*"))
            .collect()
        )
        if rank is None:
            total = sum(count for *_, count in buckets)
            rank = min(rank_fn(total), total)
            if rank <= 0:
                return None
        for _, low, high, count in buckets:
            if rank <= count:
                break
            rank -= count
        if rank == 1 or low == high:
            return low
        if rank == count:
            return high


def compute_range_boundaries(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return ascending ``column`` values that split ``df`` into at most ``num_ranges`` ranges of similar size."""
    percentiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        df.select(F.percentile_approx(column, percentiles)).first()[0]
        if percentiles
        else None
    )
    return sorted(set(boundaries or []))


def build_range_filters(column: str, boundaries: Sequence[int]) -> list[Column]:
    """Build one filter per range defined by the ascending ``boundaries``. Every value matches exactly one."""
    lower_filters = [
        F.lit(True),
        *(F.col(column) > boundary for boundary in boundaries),
    ]
    upper_filters = [
        *(F.col(column) <= boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        lower & upper for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]


def get_first_rows(df: DataFrame, limit: int, row_key: str = "row_id") -> DataFrame:
    """Return the first ``limit`` rows by week and ``row_key``, with row numbers. Only those rows are sorted."""
    remaining = limit
    for week, count in sorted(df.groupBy("week").count().collect()):
        if count > remaining:
            in_week = F.col("week") == week
            last_key = get_value_at_rank(
                df.filter(in_week), F.col(row_key), lambda _: remaining
            )
            df = df.filter(
                (F.col("week") < week) | (in_week & (F.col(row_key) <= last_key))
            )
            break
        remaining -= count
    return add_row_numbers(df, ["week", row_key])
