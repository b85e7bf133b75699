"""Jobs that compute product and five-key series statistics, and build a training table from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.operators.profiles import (
    REACH_KEYS,
    estimate_reach,
    compute_exact_reach,
    mean_sales,
)
from demandcast.operators.skew import lookup_join
from demandcast.operators.trailing import (
    DEMAND_STATISTICS,
    SERIES_WEEK,
    fill_trailing_prices,
    compute_trailing_statistics,
)
from demandcast.plans.project import Project
from demandcast.plans.stored import SALES_INPUTS
from demandcast.session import run_concurrently
from demandcast.sources.csv_files import write_table
from demandcast.sources.partitioned import PartitionedTable


def product_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sold product's mean demand and mean units sold."""
    project = Project(spark, data_dir)
    means_df = materialize(mean_sales(project.sales))
    write_table(means_df, project.output("product_means"), decimals=4)
    return means_df


def product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sold product's reach: exact distinct counts of depots, channels, routes and clients."""
    project = Project(spark, data_dir)
    reach_df = materialize(compute_exact_reach(project.sales))
    write_table(reach_df, project.output("product_reach"))
    return reach_df


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's reach with sketches, for when exact distinct counts are too expensive."""
    return estimate_reach(Project(spark, data_dir).sales)


def trailing_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-week trailing demand statistics per training week for series with 3+ sales in the window."""
    project = Project(spark, data_dir)
    return compute_trailing_statistics(
        project.sales, project.calendar.training_weeks
    ).drop("price")


def trailing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing mean unit price per series, imputing missing prices with the mean across series.

    Covers the same series as :func:`trailing_demand_stats`.
    """
    project = Project(spark, data_dir)
    stats_df = compute_trailing_statistics(
        project.sales, project.calendar.training_weeks
    )
    return fill_trailing_prices(stats_df.select(*SERIES_WEEK, "price"))


def trailing_training_set(
    spark: SparkSession, data_dir: str, weeks: Sequence[int] | None = None
) -> DataFrame:
    """Build a training table with one row per series and week, from trailing statistics and product profiles.

    The table is partitioned by week and exported to CSV. Its last week is also exported as a test set.
    """
    project = Project(spark, data_dir)
    weeks = weeks or project.calendar.training_weeks

    def build_partitions(missing_weeks: list[int]) -> DataFrame:
        profiles_df = (
            mean_sales(project.sales)
            .drop("row_count")
            .join(compute_exact_reach(project.sales), "product_id")
        )
        series_df, lookup_df = run_concurrently(
            spark,
            [
                lambda: fill_trailing_prices(
                    compute_trailing_statistics(project.sales, missing_weeks)
                ),
                partial(materialize, profiles_df),
            ],
        )
        keyed_df = series_df.withColumn("series", F.struct(*SERIES_WEEK))
        return lookup_join(keyed_df, lookup_df, ["product_id"], "series").select(
            *SERIES_WEEK,
            *DEMAND_STATISTICS,
            "price",
            "mean_demand",
            "mean_sales",
            *REACH_KEYS,
            "target",
        )

    table = PartitionedTable(
        project.stored("trailing_training", SALES_INPUTS), "target_week"
    )
    exports = {
        "train": table.read_or_build(weeks, build_partitions),
        "test": table.read([max(weeks)]),
    }
    folder = project.output("trailing_training")
    run_concurrently(
        spark,
        [partial(write_table, df, folder / name, 4) for name, df in exports.items()],
    )
    return exports["train"]
