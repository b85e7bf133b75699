"""Back-off baseline that forecasts the mean demand at the most specific aggregation level matching a request."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.measures import round_demand
from demandcast.lineage import materialize
from demandcast.operators.skew import lookup_join
from demandcast.schema import FIVE_KEYS

# Aggregation levels in fallback order, most specific first.
LEVELS = {
    "five_keys": FIVE_KEYS,
    "depot_channel": ("depot_id", "channel_id"),
    "depot": ("depot_id",),
}

Lookups = Mapping[str, DataFrame]


def mean_lookups(
    sales: DataFrame,
    keep: Callable[[str, DataFrame], DataFrame] = lambda level, totals: materialize(
        totals
    ),
    *,
    per_week: bool = False,
) -> Lookups:
    """Aggregate ``demand_count`` and ``demand_sum`` per level. ``keep`` persists a level and returns the stored table.

    Sales are scanned once: each level rolls up the persisted totals of the previous one.
    """
    source = sales.filter(F.col("demand").isNotNull()).withColumns(
        {"demand_count": F.lit(1), "demand_sum": F.col("demand")}
    )
    lookups = {}
    for level, keys in LEVELS.items():
        totals = source.groupBy(*keys, *(["week"] if per_week else [])).agg(
            F.sum("demand_count").alias("demand_count"),
            F.sum("demand_sum").alias("demand_sum"),
        )
        source = lookups[level] = keep(level, totals)
    return lookups


def stack_lookups(lookups: Lookups) -> DataFrame:
    """Union all levels into one table of means, with null for the keys that a level does not use."""
    labelled = [
        table.withColumn("match_level", F.lit(level))
        for level, table in lookups.items()
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)
    return unioned.selectExpr(
        "match_level",
        *FIVE_KEYS,
        "demand_count",
        "demand_sum / demand_count AS mean_demand",
    )


def compute_level_means(sales: DataFrame) -> DataFrame:
    """Compute the :func:`stack_lookups` table in a single aggregation, so a streaming query can maintain it."""
    level_cases = " ".join(
        f"WHEN grouping({keys[-1]}) = 0 THEN '{level}'"
        for level, keys in LEVELS.items()
    )
    return (
        sales.filter(F.col("demand").isNotNull())
        .groupingSets(list(LEVELS.values()), *FIVE_KEYS)
        .agg(
            F.expr(f"CASE {level_cases} END").alias("match_level"),
            F.count("*").alias("demand_count"),
            F.avg("demand").alias("mean_demand"),
        )
        .select("match_level", *FIVE_KEYS, "demand_count", "mean_demand")
    )


def backoff_means(
    requests: DataFrame, lookups: Lookups, *, like: DataFrame | None = None
) -> DataFrame:
    """Add ``demand``, the unrounded mean at the most specific matching level, and its ``match_level``.

    A negative mean (returns exceed sales) is used only at the last level. Unmatched requests default to 0.
    See :func:`~demandcast.operators.skew.lookup_join` for ``like``.
    """
    joined = requests
    for level, table in lookups.items():
        join_keys = [name for name in table.columns if name in ("week", *FIVE_KEYS)]
        means = table.selectExpr(
            *join_keys, f"demand_sum / demand_count AS {level}_mean"
        )
        joined = lookup_join(
            joined, means, join_keys, "id", like=requests if like is None else like
        )
    best_match = F.expr("""CASE
            WHEN five_keys_mean >= 0 THEN struct(five_keys_mean AS demand, 'five_keys' AS match_level)
            WHEN depot_channel_mean >= 0 THEN struct(depot_channel_mean AS demand, 'depot_channel' AS match_level)
            WHEN depot_mean IS NOT NULL THEN struct(depot_mean AS demand, 'depot' AS match_level)
            ELSE struct(0D AS demand, 'default' AS match_level)
        END""")
    return joined.withColumn("_choice", best_match).select(
        *requests.columns, "_choice.*"
    )


def backoff_forecast(
    requests: DataFrame, lookups: Lookups, *, like: DataFrame | None = None
) -> DataFrame:
    """Return :func:`backoff_means` with ``demand`` rounded to whole units."""
    return backoff_means(requests, lookups, like=like).withColumn(
        "demand", round_demand("demand")
    )
