"""Jobs that build the weekly panel and the feature tables for training and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.operators import dimensions, panel
from demandcast.operators.baseline import backoff_means
from demandcast.operators.cleaning import filter_weeks
from demandcast.operators.features import get_affected_cells, requests_with_lags
from demandcast.operators.forecasts import extended_history
from demandcast.operators.panel import LagOptions
from demandcast.operators.quality import flag_late_sales
from demandcast.operators.skew import aggregate_with_skew_handling
from demandcast.plans import stored
from demandcast.plans.project import Project
from demandcast.schema import CELL_KEYS, PAIR_KEYS
from demandcast.session import run_concurrently, repartition_if_large
from demandcast.sources.csv_files import write_table


def weekly_pair_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales to one row per product, client and week, with the exact median demand."""
    return panel.aggregate_weekly_cells(Project(spark, data_dir).sales).select(
        *CELL_KEYS,
        "row_count",
        "demand_count",
        "demand_sum",
        "median_demand",
        F.try_divide("log_sum", "log_count").alias("mean_log_demand"),
    )


def approx_weekly_median(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate the median demand per product, client and week using bounded-size quantile sketches."""
    return panel.approximate_medians(Project(spark, data_dir).sales, accuracy)


def pair_lag_features(
    spark: SparkSession, data_dir: str, lags: LagOptions = LagOptions()
) -> DataFrame:
    """Backfill lags, prior demand and frequency for every product and client in every week with sales."""
    return panel.lag_features(Project(spark, data_dir).sales, lags)


def training_set(
    spark: SparkSession,
    data_dir: str,
    weeks: Sequence[int] | None = None,
    lags: LagOptions = LagOptions(),
) -> DataFrame:
    """Build, store and export the sales of the training weeks with their lag, town and product features.

    Sales at depots whose town has no activity are excluded. Features never use demand from the sale's own week
    or later. Weeks completed by a previous run are not rebuilt.
    """
    project = Project(spark, data_dir, lags)
    features = stored.training(project, weeks)
    write_table(features, project.output(f"training_{lags.label}"), decimals=4)
    return features


def training_set_log_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with log-scale demand features to reduce the influence of bulk orders."""
    return training_set(spark, data_dir, lags=LagOptions(log_scale=True))


def training_set_two_weeks_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for a two-week forecast horizon, where the week before the target is unavailable."""
    return training_set(spark, data_dir, lags=LagOptions(first_lag=2))


def scoring_set(
    spark: SparkSession,
    data_dir: str,
    weeks: Sequence[int] | None = None,
    lags: LagOptions = LagOptions(),
) -> DataFrame:
    """Build the request features from observed sales only, and export each week separately."""
    project = Project(spark, data_dir, lags)
    weeks = sorted(set(weeks or project.calendar.forecast_weeks))
    features = stored.request_features(project, weeks, keep_all=False)
    folder = project.output(f"scoring_{lags.label}")
    writes = [
        partial(
            write_table,
            filter_weeks(features, [week]),
            folder / f"week_{week}",
            decimals=4,
        )
        for week in weeks
    ]
    run_concurrently(spark, writes)
    return features


def scoring_set_log_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request features that match the log-scale training table."""
    return scoring_set(spark, data_dir, lags=LagOptions(log_scale=True))


def scoring_set_two_weeks_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the second forecast week without depending on the first."""
    week = Project(spark, data_dir).calendar.last_week + 2
    return scoring_set(spark, data_dir, [week], LagOptions(first_lag=2))


def feedback_scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the second forecast week after appending the first week's baseline to the history."""
    project = Project(spark, data_dir)
    week1_df, week2_df = (
        filter_weeks(project.requests, [project.calendar.last_week + horizon])
        for horizon in (1, 2)
    )
    dims, scored = run_concurrently(
        spark,
        [
            partial(stored.dimensions, project),
            lambda: materialize(backoff_means(week1_df, stored.lookups(project))),
        ],
    )
    return dims.attach(
        requests_with_lags(extended_history(project.sales, scored), week2_df),
        "id",
        keep_all=True,
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale in the training weeks to the price and town count as of the start of its week.

    The standard dimensions cover all weeks and leak some future data into backtests; these features do not.
    """
    project = Project(spark, data_dir)
    weeks = project.calendar.training_weeks
    depots = dimensions.parse_depots(project.table("depot_towns"))
    attributes = dimensions.parse_products(project.table("product_catalog"))
    weekly_dims = [
        dimensions.compute_town_activity(
            dimensions.count_depot_sales_before(project.sales, weeks), depots
        ),
        dimensions.price_products(
            attributes, dimensions.mean_prices_before(project.sales, weeks)
        ).select("product_id", "week", "price"),
    ]
    activity, prices = run_concurrently(
        spark, [partial(materialize, table) for table in weekly_dims]
    )
    enriched = dimensions.attach_activity(
        filter_weeks(project.sales, weeks), activity, "row_id", keep_all=True
    )
    return dimensions.attach_products(enriched, prices, "row_id").select(
        "row_id", "week", "depot_id", "product_id", "client_count", "price"
    )


def refresh_late_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving sales into the stored lag feature table, and return the affected rows.

    The table is initialized from on-time sales. ``is_new`` flags rows that were not in that initial table.
    """
    project = Project(spark, data_dir)
    sales = flag_late_sales(project.sales)
    late_counts = materialize(
        aggregate_with_skew_handling(
            sales.filter("is_late"), CELL_KEYS, F.count("*").alias("late_rows")
        )
    )
    table = stored.lag_table(
        project, on_time=sales.filter("NOT is_late"), late=late_counts
    )

    is_new = F.col("late_rows").eqNullSafe(F.col(panel.FREQUENCY)).alias("is_new")
    affected_cells = get_affected_cells(late_counts, table.read(joined_on=PAIR_KEYS))
    late_counts = repartition_if_large(late_counts, CELL_KEYS, project.sales.count())
    return affected_cells.join(late_counts, list(CELL_KEYS), "left").select(
        *CELL_KEYS, is_new, *project.lags.columns
    )
