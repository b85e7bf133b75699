"""Week filtering and missing-value imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_weeks(df: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Return the rows in the given weeks."""
    return df.filter(F.col("week").isin(*weeks))


def get_distinct_weeks(df: DataFrame) -> list[int]:
    """Return the distinct weeks in ascending order."""
    return sorted(row.week for row in df.select("week").distinct().collect())


def expand_as_of_weeks(sales: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Replicate each sale for every later week in ``weeks``, replacing its ``week`` with that as-of week.

    Grouping the result by week gives point-in-time aggregates as of the start of each week.
    """
    exploded = sales.withColumn("seen_from", F.explode(F.array(*map(F.lit, weeks))))
    prior_sales = exploded.filter(
        (F.col("week") < max(weeks)) & (F.col("week") < F.col("seen_from"))
    )
    return prior_sales.drop("week").withColumnRenamed("seen_from", "week")


def fill_with_mean(
    df: DataFrame, column: str, week_column: str | None = None
) -> DataFrame:
    """Impute nulls in ``column`` with its unweighted mean, computed per week if ``week_column`` is given.

    ``df`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    if week_column is None:
        return df.withColumn(
            column, F.coalesce(column, df.select(F.avg(column)).scalar())
        )
    # Small enough to broadcast: one row per week.
    means = F.broadcast(df.groupBy(week_column).agg(F.avg(column).alias("_mean")))
    imputed = df.join(means, week_column).withColumn(
        column, F.coalesce(column, "_mean")
    )
    return imputed.select(*df.columns)
