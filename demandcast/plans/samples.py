"""Jobs that sample rows and split them into training and validation sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.measures import log_demand
from demandcast.operators.cleaning import filter_weeks
from demandcast.operators.dimensions import attach_activity
from demandcast.operators.ordering import get_first_rows
from demandcast.operators.sampling import (
    time_holdout_condition,
    sample_exactly,
    split_exactly,
)
from demandcast.plans import stored
from demandcast.plans.project import Project
from demandcast.schema import FIVE_KEYS


def sample_history_rows(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Randomly sample an exact fraction of the sales, for cheaper training experiments."""
    sales_df = Project(spark, data_dir).sales.select(
        "row_id", "week", *FIVE_KEYS, "demand"
    )
    return sample_exactly(sales_df, share, seed)


def split_random(
    spark: SparkSession, data_dir: str, valid_share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Randomly flag an exact fraction of the training weeks' sales for validation."""
    project = Project(spark, data_dir)
    sales_df = filter_weeks(project.sales, project.calendar.training_weeks).select(
        "row_id", "week", "demand"
    )
    return split_exactly(sales_df, valid_share, seed)


def split_by_time(
    spark: SparkSession, data_dir: str, holdout_week: int | None = None
) -> DataFrame:
    """Label each sale with its log demand, and flag sales from the holdout week onward for validation.

    ``holdout_week`` defaults to the last week; 0 disables the holdout.
    """
    project = Project(spark, data_dir)
    is_validation = time_holdout_condition(
        project.calendar.last_week if holdout_week is None else holdout_week
    )
    return project.sales.select(
        "row_id", "week", log_demand().alias("label"), is_validation.alias("is_valid")
    )


def first_fit_rows(
    spark: SparkSession, data_dir: str, limit: int = 3_000_000
) -> DataFrame:
    """Select and number the earliest training rows, up to ``limit``, to cap the training set size."""
    project = Project(spark, data_dir)
    sales_df = filter_weeks(project.sales, project.calendar.training_weeks)
    active_df = attach_activity(
        sales_df, stored.activity(project), "row_id", keep_all=False
    )
    return get_first_rows(active_df.select("row_id", "week"), limit)
