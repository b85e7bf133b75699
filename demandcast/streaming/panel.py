"""Incrementally update the weekly panel with exact medians and no cutoff for late-arriving sales.

An exact median needs every value in its cell, but each state entry must stay bounded. Demand is nearly always
a small integer, so the state counts each cell's *common* values in a fixed-size histogram. Each *rare* value
is counted under its own state key and stored once in a per-week table. A micro-batch therefore needs only
the state of the cells it updates and the tables for their weeks, and never rescans earlier sales.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.operators.cleaning import filter_weeks, get_distinct_weeks
from demandcast.operators.forecasts import union_all
from demandcast.operators.panel import COPIES, aggregate_weekly_cells
from demandcast.operators.skew import HotKeys, salted_join
from demandcast.schema import CELL_KEYS, PAIR_KEYS
from demandcast.session import run_concurrently
from demandcast.sources.folder import Folder
from demandcast.sources.partitioned import RollingVersions, UpsertTable
from demandcast.streaming.job import StreamJob

COMMON_DEMANDS = range(-32, 480)


def track_weekly_cells(sales: DataFrame, folder: Folder) -> StreamJob:
    """Upsert the row count and the demand count, sum and median for each cell with new sales."""
    panel = UpsertTable(folder / "table", CELL_KEYS)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        batch_df = materialize(batch_df)
        updated_cells = batch_df.filter("rare IS NULL")
        cells_with_rare = updated_cells.filter("rare_count > 0").select(*CELL_KEYS)
        rare_counts = batch_df.filter("rare IS NOT NULL").selectExpr(
            *CELL_KEYS, "rare AS demand", f"rare_count AS {COPIES}"
        )
        update_tasks = [
            partial(_update_rare_values, rare_counts, folder, week, batch)
            for week in get_distinct_weeks(cells_with_rare)
        ]
        rare_values = union_all(
            [rare_counts.limit(0), *run_concurrently(folder.spark, update_tasks)]
        )
        hot_pairs = HotKeys.find(rare_values, PAIR_KEYS)
        matched_rare_values = salted_join(
            rare_values, cells_with_rare, CELL_KEYS, hot_pairs, "demand", "left_semi"
        )
        cells = aggregate_weekly_cells(
            _explode_common_values(updated_cells).unionByName(matched_rare_values),
            hot_pairs,
        )
        panel.upsert(
            cells.select(
                *CELL_KEYS, "row_count", "demand_count", "demand_sum", "median_demand"
            ),
            batch,
        )

    return StreamJob(_count_values(sales), process_batch, panel.read, folder, "update")


def _count_values(sales: DataFrame) -> DataFrame:
    """Aggregate into one state entry per cell, updated by each of its sales, plus one per cell and ``rare`` value."""
    is_common = f"(demand = rint(demand) AND demand BETWEEN {COMMON_DEMANDS[0]} AND {COMMON_DEMANDS[-1]})"
    rare_key_expr = (
        f"explode(IF(NOT {is_common}, array(NULL, demand), array(NULL))) AS rare"
    )
    # Use more bins than there are common values so the histogram never merges distinct values.
    histogram_expr = (
        f"histogram_numeric(IF({is_common}, demand, NULL), {len(COMMON_DEMANDS) + 1})"
    )
    return (
        sales.selectExpr(*CELL_KEYS, "demand", rare_key_expr)
        .groupBy(*CELL_KEYS, "rare")
        .agg(
            F.expr(f"{histogram_expr} AS histogram"),
            F.expr("count_if(demand IS NULL) AS missing_count"),
            F.expr(f"count_if(NOT {is_common}) AS rare_count"),
        )
    )


def _explode_common_values(cells: DataFrame) -> DataFrame:
    bins = cells.selectExpr(*CELL_KEYS, "inline(histogram)").selectExpr(
        *CELL_KEYS, "rint(x) AS demand", f"bigint(y) AS {COPIES}"
    )
    null_counts = cells.filter("missing_count > 0").selectExpr(
        *CELL_KEYS, f"missing_count AS {COPIES}"
    )
    return bins.unionByName(null_counts, allowMissingColumns=True)


def _update_rare_values(
    counted: DataFrame, folder: Folder, week: int, batch: int
) -> DataFrame:
    """Merge, store and return one week's distinct rare values. Counts only increase, so the maximum is the latest."""
    versions = RollingVersions(folder / "rare_values" / f"week_{week}")
    values = filter_weeks(counted, [week])
    if previous_version := versions.latest(before=batch):
        combined = values.unionByName((previous_version / "values").read(values.schema))
        values = combined.groupBy(*CELL_KEYS, "demand").agg(F.max(COPIES).alias(COPIES))
    return (
        versions.store(batch, lambda version: (version / "values").write(values))
        / "values"
    ).read(values.schema)
