"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from demandcast.schema import FIVE_KEYS, HISTORY_SCHEMA, INPUT_TABLES, REQUESTS_SCHEMA
from demandcast.session import create_local_df


def create_session_with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def run_jobs_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_job`` concurrently for each distinct ``job`` of the selected tests that use the requesting fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(run_job, job)
            for job in dict.fromkeys(test.callspec.params["job"] for test in tests)
        }


def make_sale(week: int, demand: float | None, **values: object) -> dict:
    """Build a sales record. Unspecified keys default to 1."""
    return {"week": week, **dict.fromkeys(FIVE_KEYS, 1), "demand": demand, **values}


def ask(week: int, **values: object) -> dict:
    """Build a forecast request record. Unspecified keys default to 1."""
    return {"week": week, **dict.fromkeys(FIVE_KEYS, 1), **values}


def with_sequential_ids(rows: Iterable[dict], id_col: str) -> list[dict]:
    """Return the rows with ``id_col`` set to the 1-based row number, preserving any existing IDs."""
    return [{id_col: row_number, **row} for row_number, row in enumerate(rows, start=1)]


def create_sales_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_local_df(
        spark,
        [
            map(row.get, HISTORY_SCHEMA.names)
            for row in with_sequential_ids(rows, "row_id")
        ],
        HISTORY_SCHEMA,
    )


def create_requests_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_local_df(
        spark,
        [
            map(row.get, REQUESTS_SCHEMA.names)
            for row in with_sequential_ids(rows, "id")
        ],
        REQUESTS_SCHEMA,
    )


def write_data(data_dir: Path, tables: Mapping[str, list[dict] | pd.DataFrame]) -> str:
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        rows = tables.get(name, [])
        convert = (
            pa.Table.from_pandas
            if isinstance(rows, pd.DataFrame)
            else pa.Table.from_pylist
        )
        pq.write_table(
            convert(rows, to_arrow_schema(schema)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order and allowing for floating-point error."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in scalar_fields
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_list(field.type):
            assert pc.list_value_length(left).equals(
                pc.list_value_length(right)
            ), f"lengths differ in {field.name}"
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert left.equals(right), f"values differ in {field.name}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_job_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run ``action`` and return the IDs of the Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its jobs."""
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stages = {
        stage
        for job in capture_job_ids(spark, action)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # In a long-running session the status store evicts skipped stages immediately; they wrote no shuffle data.
    return sum(
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def read_export(path: str) -> list[dict]:
    """Read a CSV export's part files in name order and return the records with string values."""
    records = []
    for part_file in sorted(local_path(path).glob("part-*")):
        with part_file.open(encoding="utf-8", newline="") as lines:
            records += csv.DictReader(lines)
    return records


def file_names(path: str) -> set[str]:
    """Return the names of all part files under ``path``. Spark generates new names on every write."""
    return {part_file.name for part_file in local_path(path).rglob("part-*")}


def root_mean_square(errors: np.ndarray | pd.Series) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
