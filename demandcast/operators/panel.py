"""The sparse weekly product-client panel and the lag features derived from it.

A *cell* is one product-client pair in one week. Every cell statistic, including the median, is expressed as a sum
of partial aggregates, so the same expressions work on individual sales, value counts and whole cells.

Nearly every cell has a single sale, so pre-aggregating non-hot pairs would not shrink the shuffle. They are
shuffled once, by pair, and their medians and lags for all weeks are computed with one sort and one pass. Sales of
hot pairs are never shuffled: they are reduced to value counts first, and their features are broadcast-joined back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from demandcast.lineage import materialize
from demandcast.operators.skew import HotKeys
from demandcast.operators.sweep import COPIES, FREQUENCY, LOG_DEMAND, PRIOR_COUNT, Sweep
from demandcast.schema import CELL_KEYS, PAIR_KEYS
from demandcast.session import get_shuffle_partitions

MAX_LAG = 4

# Client first: its cardinality is far higher than product's, so the sort rarely has to compare a second column.
_BY_PAIR = "PARTITION BY client_id, product_id"

_ADDITIVE_COLUMNS = (
    "row_count",
    "target_count",
    "demand_count",
    "demand_sum",
    "log_count",
    "log_sum",
)

# A task sorts its rows and then holds all their cells in memory, which takes about 300 bytes per row.
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class LagOptions:
    """Options controlling which demand features are built.

    ``first_lag`` is the forecast horizon: a value of 2 excludes the week before the target.
    ``log_scale`` uses the weekly mean of ``ln(1 + demand)`` in place of the weekly median of demand.
    """

    first_lag: int = 1
    log_scale: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.first_lag <= MAX_LAG:
            raise ValueError(
                f"first_lag must lie between 1 and {MAX_LAG}, not {self.first_lag}."
            )

    @property
    def offsets(self) -> range:
        """The week offsets that get a lag column."""
        return range(self.first_lag, MAX_LAG + 1)

    @property
    def columns(self) -> tuple[str, ...]:
        """The names of the feature columns derived from the panel."""
        aggregate_cols = (
            "sum_of_lag_features",
            "sum_of_prior_demand",
            "mean_of_prior_demand",
            FREQUENCY,
        )
        return (*(f"lag{lag}" for lag in self.offsets), *aggregate_cols)

    @property
    def label(self) -> str:
        """A directory name that distinguishes tables built with different options."""
        return f"{'log' if self.log_scale else 'units'}_from_lag{self.first_lag}"

    def available(self, features: Sequence[str]) -> tuple[str, ...]:
        """Return ``features`` without the lags below ``first_lag``."""
        excluded = {f"lag{lag}" for lag in range(1, self.first_lag)}
        return tuple(name for name in features if name not in excluded)


def find_hot_pairs(df: DataFrame) -> HotKeys:
    """Find the pairs that would skew a shuffle or have too many rows for a single task."""
    hot_pairs = HotKeys.find(df, PAIR_KEYS)
    num_partitions = math.ceil(hot_pairs.row_count / (2 * _ROWS_PER_TASK))
    return (
        HotKeys.find(df, PAIR_KEYS, parts=num_partitions)
        if num_partitions > get_shuffle_partitions(df.sparkSession)
        else hot_pairs
    )


def aggregate_weekly_cells(
    sales: DataFrame, hot_pairs: HotKeys | None = None
) -> DataFrame:
    """Aggregate to one row per cell: its row count and the count, sum, exact median and log-scale sum of demand.

    ``sales`` may be pre-aggregated into value counts, with ``copies`` as the number of sales each row represents.
    """
    if hot_pairs is None:
        hot_pairs = HotKeys.find(sales, PAIR_KEYS)
    flagged = _with_target_flag(sales, "true")
    non_hot_cells = _aggregate_by_cell(_non_hot_partial_aggregates(flagged, hot_pairs))
    return (
        non_hot_cells.unionByName(_aggregate_hot_cells(flagged, hot_pairs))
        if hot_pairs
        else non_hot_cells
    )


def lag_features(
    sales: DataFrame, options: LagOptions = LagOptions(), wanted: str = "true"
) -> DataFrame:
    """Compute the lag features and sales count of every cell that has sales.

    ``wanted`` is a SQL predicate selecting the cells to return. It must hold for all sales of a cell or for none.
    """
    flagged = _with_target_flag(sales, wanted)
    hot_pairs = find_hot_pairs(sales)
    non_hot_lags = _sweep_non_hot_pairs(
        flagged, hot_pairs, options, CELL_KEYS, options.columns, by_cell=True
    )
    if not hot_pairs:
        return non_hot_lags
    hot_lags = _with_window_lags(
        _aggregate_hot_cells(flagged, hot_pairs), options
    ).filter("target_count > 0")
    return non_hot_lags.unionByName(hot_lags.selectExpr(*non_hot_lags.columns))


def with_lag_features(
    df: DataFrame,
    options: LagOptions = LagOptions(),
    hot_pairs: HotKeys | None = None,
    *,
    counted: bool = False,
) -> DataFrame:
    """Return the rows flagged ``is_target``, with lag features computed from all their pair's rows in earlier weeks.

    The frequency feature counts the target rows of a cell. If ``counted`` is set, also add ``prior_count``, the
    number of values included in the prior sum and mean.
    """
    if hot_pairs is None:
        hot_pairs = find_hot_pairs(df)
    feature_cols = [*options.columns, PRIOR_COUNT] if counted else options.columns
    passthrough_cols = [name for name in df.columns if name != "is_target"]
    non_hot_targets = _sweep_non_hot_pairs(
        df, hot_pairs, options, passthrough_cols, feature_cols
    )
    if not hot_pairs:
        return non_hot_targets
    hot_lags = _with_window_lags(_aggregate_hot_cells(df, hot_pairs), options).filter(
        "target_count > 0"
    )
    # Safe to broadcast: one row per target week of a hot pair, and at most two hot pairs per shuffle partition.
    cell_features = F.broadcast(hot_lags.selectExpr(*CELL_KEYS, *feature_cols))
    hot_targets = (
        df.filter(hot_pairs.matches)
        .filter("is_target")
        .join(cell_features, list(CELL_KEYS))
    )
    return non_hot_targets.unionByName(
        hot_targets.selectExpr(*passthrough_cols, *feature_cols)
    )


def approximate_medians(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each cell's median from a mergeable sketch, with a relative rank error of at most ``1 / accuracy``."""
    return (
        sales.filter(F.col("demand").isNotNull())
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("demand_count"),
            F.percentile_approx("demand", 0.5, accuracy).alias("median_demand"),
        )
    )


def _copies_expr(sales: DataFrame) -> str:
    return f"bigint({COPIES})" if COPIES in sales.columns else "1L"


def _with_target_flag(sales: DataFrame, target_expr: str) -> DataFrame:
    return sales.selectExpr(
        *CELL_KEYS,
        "demand",
        f"{_copies_expr(sales)} AS {COPIES}",
        f"{target_expr} AS is_target",
    )


def _non_hot_partial_aggregates(df: DataFrame, hot_pairs: HotKeys) -> DataFrame:
    return _with_median_contribution(
        _with_partial_aggregates(
            _repartition_by_pair(df.filter(~hot_pairs.matches), hot_pairs.row_count)
        )
    )


def _sweep_non_hot_pairs(
    df: DataFrame,
    hot_pairs: HotKeys,
    options: LagOptions,
    kept: Sequence[str],
    feature_cols: Sequence[str],
    *,
    by_cell: bool = False,
) -> DataFrame:
    """Return the ``kept`` columns and ``feature_cols`` for non-hot pairs, per target row (or cell, if ``by_cell``)."""
    target_only_cols = {
        name: F.when(F.col("is_target"), F.col(name))
        for name in kept
        if name not in (*CELL_KEYS, "demand", COPIES)
    }
    partitioned = _repartition_by_pair(
        df.filter(~hot_pairs.matches).withColumns(target_only_cols), hot_pairs.row_count
    )
    # The sort only reads full rows when the first key ties, so use a first key that is nearly unique per pair.
    partitioned = partitioned.withColumn(
        "_pair", F.expr("shiftleft(bigint(client_id), 32) ^ bigint(product_id)")
    )
    sort_keys = ("_pair", "client_id", "product_id", "week")
    if options.log_scale:
        sorted_df = partitioned.sortWithinPartitions(*sort_keys).withColumn(
            LOG_DEMAND, F.log1p("demand")
        )
    else:
        sorted_df = partitioned.sortWithinPartitions(*sort_keys, "demand")
    feature_fields = [
        StructField(
            name, LongType() if name in (FREQUENCY, PRIOR_COUNT) else DoubleType()
        )
        for name in feature_cols
    ]
    schema = StructType([*(df.schema[name] for name in kept), *feature_fields])
    sweep = Sweep(schema.names, options.offsets, options.log_scale, by_cell)
    return sorted_df.drop("_pair").mapInArrow(
        lambda batches: sweep.over(batches), schema
    )


def _repartition_by_pair(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition by pair into enough partitions to bound the rows per task, since AQE only coalesces them."""
    if row_count <= _ROWS_PER_TASK:
        return df.repartition(*PAIR_KEYS)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * math.ceil(row_count / (cores * _ROWS_PER_TASK)), *PAIR_KEYS
    )


def _aggregate_hot_cells(df: DataFrame, hot_pairs: HotKeys) -> DataFrame:
    by_value = df.filter(hot_pairs.matches).groupBy(*CELL_KEYS, "demand", "is_target")
    value_counts = materialize(
        by_value.agg(F.expr(f"sum({_copies_expr(df)}) AS {COPIES}"))
    )
    return _aggregate_by_cell(
        _with_median_contribution(
            _compact_far_from_median(_with_partial_aggregates(value_counts))
        )
    )


def _with_partial_aggregates(df: DataFrame) -> DataFrame:
    """Add each row's contribution to the counts and sums of its cell."""
    weight = _copies_expr(df)
    return df.selectExpr(
        "*",
        f"{weight} AS row_count",
        f"IF(is_target, {weight}, 0) AS target_count",
        f"IF(demand IS NULL, 0, {weight}) AS demand_count",
        f"{weight} * demand AS demand_sum",
        f"IF(demand > -1, {weight}, 0) AS log_count",
        f"{weight} * log1p(demand) AS log_sum",
    )


def _with_median_weight(partial_aggs: DataFrame) -> DataFrame:
    """Add ``middle_share``: 0.5 if the row contains the cell's lower median, plus 0.5 if it contains the upper."""
    window_prefix = (
        f"{_BY_PAIR}, week ORDER BY demand ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    ranked = partial_aggs.selectExpr(
        "*",
        f"sum(demand_count) OVER ({window_prefix} CURRENT ROW) AS through",
        f"sum(demand_count) OVER ({window_prefix} UNBOUNDED FOLLOWING) / 2 AS half",
    )
    has_lower_median = "through - demand_count < half AND half <= through"
    has_upper_median = "through - demand_count <= half AND half < through"
    return ranked.selectExpr(
        *partial_aggs.columns,
        f"(int({has_lower_median}) + int({has_upper_median})) / 2 AS middle_share",
    )


def _with_median_contribution(partial_aggs: DataFrame) -> DataFrame:
    return _with_median_weight(partial_aggs).selectExpr(
        "*", "nullif(middle_share, 0) * demand AS median_demand"
    )


def _sum_exprs() -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _ADDITIVE_COLUMNS]


def _aggregate_by_cell(partial_aggs: DataFrame) -> DataFrame:
    return partial_aggs.groupBy(*CELL_KEYS).agg(
        *_sum_exprs(), F.expr("sum(median_demand) AS median_demand")
    )


def _compact_far_from_median(partial_aggs: DataFrame) -> DataFrame:
    """Merge the partial aggregates far from each hot cell's median, without changing the median.

    Values are range-partitioned across all tasks. Per-range counts identify the ranges containing a cell's
    median, and values outside those ranges are clamped to their bounds. Sums are preserved.
    """
    ranges = (
        partial_aggs.filter("demand IS NOT NULL")
        .repartitionByRange(*CELL_KEYS, "demand")
        .withColumn("range_no", F.spark_partition_id())
        .groupBy(*CELL_KEYS, "range_no")
        .agg(
            F.expr("min(demand) AS demand"),
            F.expr("max(demand) AS range_end"),
            F.expr("sum(demand_count) AS demand_count"),
        )
    )
    median_ranges = _with_median_weight(ranges).filter("middle_share > 0")
    bounds = median_ranges.groupBy(*CELL_KEYS).agg(
        F.expr("min(demand) AS low"), F.expr("max(range_end) AS high")
    )
    clamped = F.expr("greatest(low, least(high, demand)) AS demand")
    # Safe to broadcast: one row per week of a hot pair.
    return (
        partial_aggs.join(F.broadcast(bounds), list(CELL_KEYS), "left")
        .groupBy(*CELL_KEYS, clamped)
        .agg(*_sum_exprs())
    )


def _with_window_lags(partial_aggs: DataFrame, options: LagOptions) -> DataFrame:
    """Add the lag features. Windows use RANGE rather than ROWS frames because a missing week must count as 0."""

    def window_sum(column: str, start: int | str, end: int) -> str:
        frame = f"RANGE BETWEEN {start} PRECEDING AND {end} PRECEDING"
        return f"sum({column}) OVER ({_BY_PAIR} ORDER BY week {frame})"

    def window_mean(start: int | str, end: int) -> str:
        return f"try_divide({window_sum(f'{scale}_sum', start, end)}, {window_sum(f'{scale}_count', start, end)})"

    scale = "log" if options.log_scale else "demand"
    lag_exprs = {
        lag: (
            window_mean(lag, lag)
            if options.log_scale
            else window_sum("median_demand", lag, lag)
        )
        for lag in options.offsets
    }
    return partial_aggs.selectExpr(
        "*",
        *(f"coalesce({expr}, 0) AS lag{lag}" for lag, expr in lag_exprs.items()),
        f"coalesce({window_sum(f'{scale}_sum', 'UNBOUNDED', options.first_lag)}, 0) AS sum_of_prior_demand",
        f"coalesce({window_mean('UNBOUNDED', options.first_lag)}, 0) AS mean_of_prior_demand",
        f"coalesce({window_sum(f'{scale}_count', 'UNBOUNDED', options.first_lag)}, 0) AS {PRIOR_COUNT}",
        f"{window_sum('target_count', 0, 0)} AS {FREQUENCY}",
    ).selectExpr(
        "*",
        f"{' + '.join(f'lag{lag}' for lag in options.offsets)} AS sum_of_lag_features",
    )
