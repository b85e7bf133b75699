"""Read CSV files as numbered lines or small tables, and write CSV exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from demandcast.functions.measures import format_decimal
from demandcast.operators.ordering import number_sorted_runs
from demandcast.sources.folder import Folder

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with their file path and input split offset."""
    return text_df.selectExpr(
        "value AS line",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file, and 1-based file IDs in file name order."""
    numbered_df = number_sorted_runs(lines_df, ["split_start"], within=["file_name"])
    return numbered_df.selectExpr(
        "group_no AS file_id", "row_no AS line_no", "line", "file_name"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as numbered lines. Large files are split across tasks."""
    return number_lines(with_file_position(spark.read.text(path)))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a well-formed CSV table, such as a catalogue or an export, and cast its columns to ``schema`` by name.

    String values may span lines, so tables with string columns use one task per file. Other files are splittable.
    """
    raw_df = _csv_reader(spark).csv(
        path, multiLine=any(isinstance(field.dataType, StringType) for field in schema)
    )
    header_map = {name: name for name in schema.names} | dict(header_names or {})
    return raw_df.select(
        *(
            raw_df[header_map[field.name]].cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def read_with_inferred_schema(
    spark: SparkSession, path: str, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a well-formed CSV table, inferring its schema from all rows. Overrides for missing columns are ignored."""
    inferred_types = _csv_reader(spark).csv(path, inferSchema=True).dtypes
    schema = ", ".join(
        f"`{name}` {(overrides or {}).get(name, sql_type)}"
        for name, sql_type in inferred_types
    )
    return _csv_reader(spark).csv(path, schema, mode="FAILFAST")


def write_table(rows: DataFrame, folder: Folder, decimals: int | None = None) -> None:
    """Overwrite the CSV export in ``folder``. Each part file has a header, and file name order preserves row order."""
    _format_doubles(rows, decimals).write.mode("overwrite").options(
        header=True, **_CSV_OPTIONS
    ).csv(folder.claim())


def write_sorted_csv(
    rows: DataFrame,
    folder: Folder,
    sort_keys: Sequence[str],
    decimals: int | None = None,
) -> None:
    """Overwrite ``folder`` with part files that form one sorted CSV file when concatenated in name order."""
    csv_line = F.to_csv(F.struct(*rows.columns), _CSV_OPTIONS)
    body_df = _format_doubles(rows, decimals).select(
        F.lit(1).alias("_section"), *sort_keys, csv_line.alias("_line")
    )
    header_df = rows.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("_section"), F.lit(",".join(rows.columns)).alias("_line")
    )
    lines_df = body_df.unionByName(header_df, allowMissingColumns=True).orderBy(
        "_section", *sort_keys
    )
    lines_df.select("_line").write.mode("overwrite").text(folder.claim())


def read_export_lines(folder: Folder) -> DataFrame:
    """Read the lines written by :func:`write_sorted_csv`, numbered from 1 across all part files."""
    lines_df = with_file_position(folder.spark.read.text(folder.path))
    return number_sorted_runs(lines_df, ["file_name", "split_start"]).selectExpr(
        "row_no AS line_no", "line"
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # Use a null sentinel that never occurs in the data, so unquoted empty fields are null and quoted ones stay empty.
    return spark.read.options(
        header=True, multiLine=True, enforceSchema=False, nullValue="\0", **_CSV_OPTIONS
    )


def _format_doubles(rows: DataFrame, decimals: int | None) -> DataFrame:
    if decimals is None:
        return rows
    double_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DoubleType)
    ]
    return rows.withColumns(
        {name: format_decimal(name, decimals) for name in double_cols}
    )
