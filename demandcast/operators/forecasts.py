"""Recursive forecasting, forecast validation and blending."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.operators.cleaning import filter_weeks
from demandcast.operators.features import (
    update_lag_features,
    requests_with_lags,
    build_timeline,
)
from demandcast.operators.panel import (
    PRIOR_COUNT,
    LagOptions,
    find_hot_pairs,
    with_lag_features,
)
from demandcast.schema import CELL_KEYS, FEATURES, FIVE_KEYS, PAIR_KEYS

# Takes requests with their lag features and adds ``demand``, keeping week, product and client.
Scorer = Callable[[DataFrame], DataFrame]


class IncompleteForecastError(ValueError):
    """Raised when a forecast has missing, duplicate or unexpected request IDs."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def as_history(scored: DataFrame) -> DataFrame:
    """Convert scored requests to the sales schema: week, the five keys and demand."""
    return scored.select("week", *FIVE_KEYS, "demand")


def as_requests(sales: DataFrame) -> DataFrame:
    """Convert sales to the request schema for backtesting, with their demand as ``actual``."""
    return sales.selectExpr("row_id AS id", "week", *FIVE_KEYS, "demand AS actual")


def extended_history(sales: DataFrame, scored: DataFrame) -> DataFrame:
    """Union observed sales and scored requests into one history, tagging each row with its origin."""
    common_cols = ("week", *FIVE_KEYS, "demand")
    observed = sales.selectExpr(
        "'observed' AS origin", "row_id AS origin_id", *common_cols
    )
    return observed.unionByName(
        scored.selectExpr("'forecast' AS origin", "id AS origin_id", *common_cols)
    )


def smoothed_demand(rows: DataFrame, last_week_share: float = 0.25) -> DataFrame:
    """Score without a model, using a weighted average of the pair's previous week and its historical mean."""
    weighted_mean = last_week_share * F.col("lag1") + (1 - last_week_share) * F.col(
        "mean_of_prior_demand"
    )
    non_feature_cols = [name for name in rows.columns if name not in FEATURES]
    return rows.select(
        *non_feature_cols, "lag1", "mean_of_prior_demand", weighted_mean.alias("demand")
    )


def forecast_recursively(
    sales: DataFrame,
    requests: DataFrame,
    weeks: Sequence[int],
    scorer: Scorer,
    options: LagOptions = LagOptions(),
) -> DataFrame:
    """Score the requests of ``weeks`` in ascending order, using each week's forecasts as history for the next.

    Sales before the first week are shuffled once to compute initial lag features for all requests. Later weeks
    are updated incrementally with the preceding forecasts (unrounded, one row per request) and any sales in
    those weeks. Each week is materialized, so executor loss never causes it to be rescored.
    """
    if not weeks:
        return scorer(requests_with_lags(sales, requests.limit(0), options))
    first_week, *later_weeks = sorted(weeks)
    base_timeline = build_timeline(
        sales.filter(F.col("week") < first_week), filter_weeks(requests, weeks)
    )
    lagged = materialize(
        with_lag_features(base_timeline, options, counted=True).drop("demand")
    )
    forecasts = [
        materialize(scorer(filter_weeks(lagged, [first_week]).drop(PRIOR_COUNT)))
    ]
    if later_weeks:
        new_history = materialize(
            sales.filter(F.col("week").between(first_week, later_weeks[-1] - 1)).select(
                *CELL_KEYS, "demand"
            )
        )
        hot_pairs = find_hot_pairs(build_timeline(new_history, lagged))
    for week in later_weeks:
        new_history = new_history.unionByName(
            forecasts[-1].select(*CELL_KEYS, "demand")
        )
        updated = update_lag_features(
            filter_weeks(lagged, [week]),
            new_history.filter(F.col("week") < week),
            options,
            hot_pairs,
        )
        forecasts.append(materialize(scorer(updated)))
    return union_all(forecasts)


def validate_same_ids(tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`IncompleteForecastError` unless every ``id`` appears exactly once in each table."""
    ids = union_all(
        df.select("id", F.lit(index).alias("place"))
        for index, df in enumerate(tables.values())
    )
    count_exprs = [F.count_if(F.col("place") == index) for index in range(len(tables))]
    id_counts = ids.groupBy("id").agg(F.array(*count_exprs).alias("times"))
    mismatches = (
        id_counts.filter("array_min(times) != 1 OR array_max(times) != 1")
        .orderBy("id")
        .take(5)
    )
    if mismatches:
        details = "; ".join(
            f"id {row.id}: {dict(zip(tables, row.times, strict=True))}"
            for row in mismatches
        )
        raise IncompleteForecastError(
            f"Every id must stand once in each table, but found {details}"
        )


def blend(forecasts: Mapping[str, DataFrame]) -> DataFrame:
    """Join forecasts on ``id`` and compute their unweighted mean, keeping each input as ``<name>_demand``."""
    validate_same_ids(forecasts)
    demand_dfs = [
        df.select("id", F.col("demand").alias(f"{name}_demand"))
        for name, df in forecasts.items()
    ]
    joined = reduce(lambda left, right: left.join(right, "id"), demand_dfs)
    sum_expr = " + ".join(f"double({name}_demand)" for name in forecasts)
    return joined.withColumn("demand", F.expr(f"({sum_expr}) / {len(forecasts)}"))
