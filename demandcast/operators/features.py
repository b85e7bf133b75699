"""Feature tables: sales or requests with their lag, town and product features."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.dimensions import attach_activity, attach_products
from demandcast.operators.panel import (
    PRIOR_COUNT,
    LagOptions,
    lag_features,
    with_lag_features,
)
from demandcast.operators.skew import (
    HotKeys,
    aggregate_with_skew_handling,
    lookup_join,
    measured,
    prefilter_by_keys,
)
from demandcast.schema import CELL_KEYS, FEATURES, FIVE_KEYS, PAIR_KEYS


@dataclass(frozen=True)
class Dimensions:
    """Dimension tables for priced products and depot activity, derived from observed sales only."""

    products: DataFrame
    activity: DataFrame

    def attach(
        self, df: DataFrame, row_key: str, *, keep_all: bool = False
    ) -> DataFrame:
        """Join the dimensions to rows that already have lag features, and put all features in canonical order.

        Rows whose depot has no activity are dropped unless ``keep_all`` is set, as forecasts must cover them too.
        """
        with_activity = attach_activity(df, self.activity, row_key, keep_all=keep_all)
        enriched = attach_products(with_activity, self.products, row_key)
        non_feature_cols = [name for name in df.columns if name not in FEATURES]
        return enriched.select(
            *non_feature_cols,
            *(name for name in FEATURES if name in enriched.columns),
            "brand",
        )


def sales_with_lags(
    sales: DataFrame, weeks: Sequence[int], options: LagOptions = LagOptions()
) -> DataFrame:
    """Return the sales in ``weeks`` with their demand and the lag features of their product-client pair."""
    is_target = F.col("week").isin(*weeks).alias("is_target")
    timeline = sales.filter(F.col("week") <= max(weeks)).select(
        "row_id", "week", *FIVE_KEYS, "demand", is_target
    )
    return with_lag_features(timeline, options)


def requests_with_lags(
    sales: DataFrame,
    requests: DataFrame,
    options: LagOptions = LagOptions(),
    hot_pairs: HotKeys | None = None,
) -> DataFrame:
    """Return the requests with lag features computed from their pair's earlier ``sales``."""
    return with_lag_features(build_timeline(sales, requests), options, hot_pairs).drop(
        "demand"
    )


def update_lag_features(
    lagged: DataFrame,
    new_sales: DataFrame,
    options: LagOptions = LagOptions(),
    hot_pairs: HotKeys | None = None,
) -> DataFrame:
    """Incrementally update requests that have lag features and ``prior_count`` with sales of weeks not yet covered."""
    renames = {name: f"known_{name}" for name in (*options.columns, PRIOR_COUNT)}
    combined = with_lag_features(
        build_timeline(new_sales, lagged.withColumnsRenamed(renames)),
        options,
        hot_pairs,
        counted=True,
    )
    totals = {
        name: F.col(name) + F.col(previous_col)
        for name, previous_col in renames.items()
    }
    lags = {f"lag{lag}": totals[f"lag{lag}"] for lag in options.offsets}
    aggregates = {
        "sum_of_lag_features": reduce(operator.add, lags.values()),
        "sum_of_prior_demand": totals["sum_of_prior_demand"],
        "mean_of_prior_demand": F.zeroifnull(
            F.try_divide(totals["sum_of_prior_demand"], totals[PRIOR_COUNT])
        ),
    }
    return combined.withColumns(lags | aggregates).drop(
        "demand", PRIOR_COUNT, *renames.values()
    )


def build_timeline(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Union the requests, flagged ``is_target``, with the cell keys and demand of their pairs' sales.

    The prefilter may also let through sales of other pairs.
    """
    history = prefilter_by_keys(
        sales.selectExpr(*CELL_KEYS, "demand", "false AS is_target"),
        requests,
        PAIR_KEYS,
    )
    return requests.selectExpr("*", "true AS is_target").unionByName(
        history, allowMissingColumns=True
    )


def get_affected_lag_features(
    late_cells: DataFrame, sales: DataFrame, options: LagOptions = LagOptions()
) -> DataFrame:
    """Recompute lag features from all ``sales`` for the cells that late-arriving sales may have changed.

    These are each pair's cells from its earliest week in ``late_cells`` onward. Other pairs are skipped.
    """
    affected_sales = lookup_join(
        sales, measured(_get_earliest_weeks(late_cells)), PAIR_KEYS, "row_id", "inner"
    )
    return lag_features(affected_sales, options, wanted="week >= since_week")


def get_affected_cells(late_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Filter ``cells`` to those in or after their pair's earliest week in ``late_cells``."""
    return (
        cells.join(_get_earliest_weeks(late_cells), list(PAIR_KEYS))
        .filter("week >= since_week")
        .drop("since_week")
    )


def _get_earliest_weeks(late_cells: DataFrame) -> DataFrame:
    return aggregate_with_skew_handling(
        late_cells, PAIR_KEYS, F.min("week").alias("since_week")
    )
