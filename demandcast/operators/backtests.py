"""Backtests that evaluate forecasters on historical weeks using only earlier data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.errors import log_error, rmsle, root_mean_square
from demandcast.functions.measures import log_demand, clamp_non_negative, restore_demand
from demandcast.operators.baseline import backoff_forecast, mean_lookups
from demandcast.operators.cleaning import filter_weeks, expand_as_of_weeks
from demandcast.operators.features import requests_with_lags
from demandcast.operators.forecasts import (
    Scorer,
    as_requests,
    forecast_recursively,
    union_all,
)
from demandcast.session import run_concurrently

BREAKDOWNS = {
    "all": "0L",
    "depot": "depot_id",
    "channel": "channel_id",
    "product": "product_id",
}


def error_breakdown(scored: DataFrame) -> DataFrame:
    """Compute the RMSLE of ``demand`` against ``actual``, overall and by depot, channel and product."""
    groups = ", ".join(
        f"struct('{name}' AS breakdown, {key} AS member_id)"
        for name, key in BREAKDOWNS.items()
    )
    errors = scored.withColumn("error", log_error("demand", "actual")).filter(
        "error IS NOT NULL"
    )
    return (
        errors.selectExpr("error", f"inline(array({groups}))")
        .groupBy("breakdown", "member_id")
        .agg(
            F.count("*").alias("row_count"),
            root_mean_square(F.col("error")).alias("rmsle"),
        )
    )


def compare_baselines(sales: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Compute the RMSLE of four baselines for each of ``weeks``, using all earlier weeks, and flag the best."""
    sales = sales.filter((F.col("demand") > -1) & (F.col("week") <= max(weeks)))
    history = expand_as_of_weeks(sales, weeks)
    requests = as_requests(filter_weeks(sales, weeks))
    lagged, lookups = run_concurrently(
        sales.sparkSession,
        [
            partial(requests_with_lags, sales, requests),
            partial(mean_lookups, history, per_week=True),
        ],
    )
    # Small enough to broadcast: one row per week.
    constants = F.broadcast(
        history.groupBy("week").agg(
            restore_demand(F.avg(log_demand())).alias("constant")
        )
    )
    scored = backoff_forecast(lagged, lookups, like=requests).join(
        constants, "week", "left"
    )
    forecasters = {
        "backoff": "demand",
        "constant": "constant",
        "last_week": "lag1",
        "prior_mean": "mean_of_prior_demand",
    }
    errors = scored.groupBy("week").agg(
        F.count("*").alias("row_count"),
        *(
            rmsle(clamp_non_negative(column), "actual").alias(name)
            for name, column in forecasters.items()
        ),
    )
    rank_window = Window.partitionBy("week").orderBy("rmsle", "forecaster")
    return errors.unpivot(
        ["week", "row_count"], list(forecasters), "forecaster", "rmsle"
    ).select(
        "week",
        "forecaster",
        "row_count",
        "rmsle",
        (F.row_number().over(rank_window) == 1).alias("is_best"),
    )


def compare_feedback(
    sales: DataFrame, weeks: Sequence[int], scorer: Scorer
) -> DataFrame:
    """Hold out all ``weeks`` and compute a scorer's weekly RMSLE, with and without recursive forecasting."""
    history = sales.filter(F.col("week") < min(weeks))
    requests = as_requests(filter_weeks(sales, weeks))
    runs = {
        True: forecast_recursively(history, requests, weeks, scorer),
        False: scorer(requests_with_lags(history, requests)),
    }
    return (
        union_all(
            scored.withColumn("feedback", F.lit(feedback))
            for feedback, scored in runs.items()
        )
        .filter(F.col("actual") > -1)
        .groupBy("feedback", "week")
        .agg(
            F.count("*").alias("row_count"),
            rmsle(clamp_non_negative("demand"), "actual").alias("rmsle"),
        )
    )
