"""Trailing-window statistics for each *series*, the sales that share all five keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.measures import unit_price
from demandcast.lineage import materialize
from demandcast.operators.cleaning import fill_with_mean
from demandcast.operators.skew import HotKeys
from demandcast.schema import FIVE_KEYS

SERIES_WEEK = ("target_week", *FIVE_KEYS)
DEMAND_STATISTICS = (
    "past_min",
    "past_max",
    "past_mean",
    "past_std",
    "trend",
    "last_week",
)

_NEIGHBOUR_OFFSETS = {"week_before": -1, "week_after": 1, "week_two_after": 2}


def compute_trailing_statistics(
    sales: DataFrame, target_weeks: Sequence[int], span: int = 5, min_rows: int = 3
) -> DataFrame:
    """Aggregate each series with at least ``min_rows`` non-null demands in the ``span`` weeks up to a target week.

    Ordered by week and arrival, the last sale is the ``target`` and the others are its history. ``price`` is the
    mean historical unit price, or null if any of those prices is null. ``trend`` compares the target with the first
    sale, so it leaks the target and must not be used as a model input.
    """
    valid_sales = sales.filter(
        F.col("demand").isNotNull()
        & F.col("week").between(min(target_weeks) - span + 1, max(target_weeks))
    ).select(*FIVE_KEYS, "week", "row_id", "demand", unit_price().alias("price"))
    # Shuffle the sales once, before exploding them into their trailing windows.
    windowed = (
        _with_neighbour_weeks(valid_sales)
        .withColumn("target_week", F.explode(F.array(*map(F.lit, target_weeks))))
        .filter(f"week > target_week - {span} AND week <= target_week")
        .withColumns(
            {
                "is_first": F.expr(
                    f"week_before IS NULL OR week_before <= target_week - {span}"
                ),
                "is_past": F.expr(
                    "week_after IS NOT NULL AND week_after <= target_week"
                ),
                "in_last_two": F.expr(
                    "week_two_after IS NULL OR week_two_after > target_week"
                ),
            }
        )
    )
    statistics = windowed.groupBy(*SERIES_WEEK).agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(demand) FILTER (WHERE is_past) AS past_min"),
        F.expr("max(demand) FILTER (WHERE is_past) AS past_max"),
        F.expr("avg(demand) FILTER (WHERE is_past) AS past_mean"),
        F.expr("stddev_pop(demand) FILTER (WHERE is_past) AS past_std"),
        F.expr("max(demand) FILTER (WHERE is_first) AS first_demand"),
        F.expr("max(demand) FILTER (WHERE is_past AND in_last_two) AS last_week"),
        F.expr("max(demand) FILTER (WHERE NOT is_past) AS target"),
        F.expr(
            "IF(bool_or(is_past AND price IS NULL), NULL, avg(price) FILTER (WHERE is_past)) AS price"
        ),
    )
    return (
        statistics.filter(F.col("row_count") >= min_rows)
        .withColumn("trend", F.try_divide("target", "first_demand") - 1)
        .select(*SERIES_WEEK, "row_count", *DEMAND_STATISTICS, "price", "target")
    )


def fill_trailing_prices(statistics: DataFrame) -> DataFrame:
    """Impute missing prices with the mean price of the target week, and flag those rows with ``is_filled``."""
    flagged = materialize(statistics).withColumn("is_filled", F.isnull("price"))
    return fill_with_mean(flagged, "price", "target_week")


def _with_neighbour_weeks(df: DataFrame) -> DataFrame:
    """Add the weeks of the previous sale and the next two sales in the same series.

    Only the first and the last two sales of a week can have a neighbour in another week. Hot series are
    salted, and only those boundary rows of each salt bucket go through the series-level window.
    """
    series_window = Window.partitionBy(*FIVE_KEYS).orderBy("week", "row_id")
    neighbour_cols = {
        name: F.lead("week", offset).over(series_window)
        for name, offset in _NEIGHBOUR_OFFSETS.items()
    }
    hot_keys = HotKeys.find(df, FIVE_KEYS)
    if not hot_keys:
        return df.withColumns(neighbour_cols)
    salted_window = Window.partitionBy(
        *FIVE_KEYS, "week", hot_keys.piece_of("row_id")
    ).orderBy("row_id")
    is_inner = (
        F.lag("row_id").over(salted_window).isNotNull()
        & F.lead("row_id", 2).over(salted_window).isNotNull()
    )
    hot_df = df.filter(hot_keys.matches).withColumn("is_inner", is_inner)
    boundary_df = (
        hot_df.filter("NOT is_inner")
        .drop("is_inner")
        .unionByName(df.filter(~hot_keys.matches))
    )
    inner_df = (
        hot_df.filter("is_inner")
        .drop("is_inner")
        .withColumns(dict.fromkeys(_NEIGHBOUR_OFFSETS, F.col("week")))
    )
    return boundary_df.withColumns(neighbour_cols).unionByName(inner_df)
