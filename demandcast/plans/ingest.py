"""Jobs that ingest sales and request CSV files and incrementally load the weekly history table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.hashing import SlotHashing
from demandcast.functions.measures import log_demand, null_to_zero
from demandcast.operators import csv_records
from demandcast.operators.csv_columns import (
    HISTORY_COLUMNS,
    LEARNER_COLUMNS,
    build_required_columns,
)
from demandcast.operators.csv_records import judge_lines
from demandcast.operators.forecasts import union_all
from demandcast.plans.project import Project
from demandcast.session import run_concurrently
from demandcast.sources.loading import load_history, load_requests
from demandcast.sources.partitioned import PartitionedTable

_LINE_TABLES = {"history": "history_csv_lines", "requests": "request_csv_lines"}
_TYPE_OVERRIDES = {"week": "int", "demand": "double"}


def ingest_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files into a typed table partitioned by week, and quarantine invalid lines."""
    project = Project(spark, data_dir)
    return load_history(
        project.table("history_csv_lines"), project.output("ingested_history")
    ).records


def ingest_request_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the request files into a typed table deduplicated by ID, and quarantine invalid or duplicate lines."""
    project = Project(spark, data_dir)
    return load_requests(
        project.table("request_csv_lines"), project.output("ingested_requests")
    ).records


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all rejected lines in the sales and request files so they can be fixed upstream."""
    project = Project(spark, data_dir)
    folder = project.output("csv_validation")
    sales, requests = run_concurrently(
        spark,
        [
            partial(judge_lines, project.table("history_csv_lines"), HISTORY_COLUMNS),
            partial(
                load_requests,
                project.table("request_csv_lines"),
                folder / "request_files",
            ),
        ],
    )
    return (folder / "quarantine").write(
        _union_with_origin([csv_records.select_rejected(sales), requests.quarantine])
    )


def read_sales_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read week, product and the given columns from the sales files, ignoring invalid values in other columns."""
    lines = Project(spark, data_dir).table("history_csv_lines")
    return csv_records.select_accepted(
        judge_lines(lines, build_required_columns(columns))
    )


def csv_selected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the sales columns required for lag features: week, product, client and demand."""
    return read_sales_columns(spark, data_dir, ["client_id", "demand"])


def csv_inferred_types(
    spark: SparkSession, data_dir: str, overrides: Mapping[str, str] = _TYPE_OVERRIDES
) -> DataFrame:
    """Infer the schema of each sales and request file from all of its values."""
    project = Project(spark, data_dir)
    steps = [
        partial(csv_records.infer_types, project.table(name), overrides)
        for name in _LINE_TABLES.values()
    ]
    return _union_with_origin(run_concurrently(spark, steps))


def hashed_csv_records(
    spark: SparkSession, data_dir: str, hashing: SlotHashing = SlotHashing()
) -> DataFrame:
    """Convert sales and request files to records for the online model: five hashed key slots and a log label."""
    project = Project(spark, data_dir)
    steps = [
        partial(judge_lines, project.table(name), LEARNER_COLUMNS)
        for name in _LINE_TABLES.values()
    ]
    records = csv_records.select_accepted(
        _union_with_origin(run_concurrently(spark, steps))
    )
    return records.withColumns(
        {"label": log_demand(), "slots": F.array(*hashing.key_slots())}
    ).drop("demand")


def append_history_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the history table by week, and return a summary of each partition.

    The table location stays the same across loads. An existing partition is only rewritten if its rows changed,
    for example due to late-arriving sales. The latest week is always reloaded, which is idempotent.
    """
    project = Project(spark, data_dir)
    table = PartitionedTable(project.growing("history_by_week"))
    table.synchronize(project.sales)

    # The unpartitioned window only processes one row per week.
    cumulative_window = Window.orderBy("week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        table.read()
        .groupBy("week")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.count("*")).over(cumulative_window).alias("rows_so_far"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            null_to_zero(F.sum("units_sold")).alias("units_sold"),
            null_to_zero(F.sum("demand")).alias("demand"),
        )
    )


def _union_with_origin(dfs: Sequence[DataFrame]) -> DataFrame:
    named_dfs = zip(_LINE_TABLES, dfs, strict=True)
    return union_all(
        df.select(F.lit(origin).alias("origin"), "*") for origin, df in named_dfs
    )
