"""Parsing and validation of CSV lines into typed records, with every line accounted for.

The input is a table of ``file_id``, ``line_no`` and ``line`` in which line 1 is a file's header. Each line is
validated independently against its file's header, so even a single large file is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.csv_fields import (
    unescape_field,
    is_missing,
    parse_number,
    split_fields,
)
from demandcast.operators.csv_columns import CsvColumn
from demandcast.operators.skew import lookup_join, measured, repartition_if_small

POSITION_COLUMNS = ("file_id", "line_no")
QUARANTINE_COLUMNS = (*POSITION_COLUMNS, "reason", "bad_column", "line")

_NUMBER_TYPES = ("int", "bigint", "double")


def judge_lines(lines: DataFrame, columns: Sequence[CsvColumn]) -> DataFrame:
    """Parse and validate each line, adding its typed values and a ``verdict``: header, skipped, rejected or accepted.

    A rejected line has a ``reason``, the first of ``bad_header``, ``bad_shape`` and ``bad_value`` that applies.
    For ``bad_value``, ``bad_column`` names the first of ``columns`` that failed validation.
    """
    names = [column.name for column in columns]
    bad_header = " OR ".join(
        [
            "field_count IS NULL",
            *(f"{col.name}_at < 0" for col in columns if col.required),
        ]
    )
    bad_column_cases = " ".join(
        f"WHEN {_is_invalid(column)} THEN '{column.name}'" for column in columns
    )
    parsed = _with_parsed_values(lines, columns).selectExpr(
        "*", f"CASE {bad_column_cases} END AS bad_column"
    )
    reason = f"""CASE
        WHEN line_no = 1 OR line IS NULL OR line = '' THEN NULL
        WHEN {bad_header} THEN 'bad_header'
        WHEN array_size(fields) IS DISTINCT FROM field_count THEN 'bad_shape'
        WHEN bad_column IS NOT NULL THEN 'bad_value'
    END AS reason"""
    verdict = """CASE
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN line_no = 1 THEN 'header'
        WHEN line != '' THEN 'accepted'
        ELSE 'skipped'
    END AS verdict"""
    result_expr = _pushdown_barrier(
        verdict,
        "reason",
        "IF(reason = 'bad_value', bad_column, NULL) AS bad_column",
        *names,
    )
    return parsed.selectExpr("*", reason).selectExpr(
        *POSITION_COLUMNS, "line", result_expr
    )


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return the position and typed values of the accepted lines."""
    return validated.filter("verdict = 'accepted'").drop(
        "verdict", "reason", "bad_column", "line"
    )


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the position, error details and raw text of the rejected lines."""
    return validated.filter("verdict = 'rejected'").select(*QUARANTINE_COLUMNS)


def prepare_for_storage(validated: DataFrame) -> DataFrame:
    """Keep typed values only for accepted lines and raw text only for rejected ones."""
    value_columns = [
        name
        for name in select_accepted(validated).columns
        if name not in POSITION_COLUMNS
    ]
    accepted_values = {
        name: F.expr(f"IF(verdict = 'accepted', {name}, NULL)")
        for name in value_columns
    }
    return validated.withColumns(
        {**accepted_values, "line": F.expr("IF(verdict = 'rejected', line, NULL)")}
    )


def deduplicate_by_id(requests: DataFrame) -> DataFrame:
    """Keep the earliest accepted line for each ``id``, with the occurrence count as ``times_seen``."""
    value_columns = [
        name for name in requests.columns if name not in ("id", *POSITION_COLUMNS)
    ]
    earliest = requests.groupBy("id").agg(
        F.min(F.struct(*POSITION_COLUMNS, *value_columns)).alias("first"),
        F.count("*").alias("times_seen"),
    )
    return earliest.select(
        "id",
        *(f"first.{name}" for name in (*value_columns, *POSITION_COLUMNS)),
        "times_seen",
    )


def find_duplicate_requests(validated: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the valid request lines dropped by :func:`deduplicate_by_id`, as quarantine records."""
    originals = deduplicated.filter("times_seen > 1").select(
        "id", F.struct(*POSITION_COLUMNS).alias("winner")
    )
    accepted = validated.filter("verdict = 'accepted'").select(
        "id", *QUARANTINE_COLUMNS, F.struct(*POSITION_COLUMNS).alias("place")
    )
    duplicates = lookup_join(accepted, originals, ["id"], "place", "inner").filter(
        "place != winner"
    )
    return duplicates.withColumn("reason", F.lit("repeated_id")).select(
        *QUARANTINE_COLUMNS
    )


def infer_types(lines: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Infer each file's column types from all of their values, and count the values that do not conform.

    A column is ``bigint`` if all its values are, else ``double`` if all are, else ``string``. ``overrides``
    set column types by name, and are ignored for files without such a column.
    """
    unknown_types = set(overrides.values()) - {*_NUMBER_TYPES, "string"}
    if unknown_types:
        raise ValueError(
            f"Cannot override to {sorted(unknown_types)}; use string or one of {_NUMBER_TYPES}."
        )
    headers = measured(_parse_headers(lines))
    data_lines = repartition_if_small(lines.filter("line_no != 1 AND line != ''"))
    records = _split_lines(
        lookup_join(
            data_lines,
            headers.drop("names"),
            ["file_id"],
            "line_no",
            "inner",
            like=lines,
        )
    )
    type_counts = (
        records.filter("array_size(fields) = field_count")
        .select("file_id", F.posexplode("fields"))
        .selectExpr("file_id", "pos", f"{unescape_field('col')} AS text")
        .groupBy("file_id", "pos")
        .agg(
            F.expr(f"count_if({is_missing('text')}) AS missing_values"),
            F.expr(f"count_if(NOT {is_missing('text')}) AS fits_string"),
            *(
                F.expr(f"count({parse_number('text', sql_type)}) AS fits_{sql_type}")
                for sql_type in _NUMBER_TYPES
            ),
        )
    )
    header_fields = headers.select(
        "file_id", F.posexplode("names").alias("pos", "column_name")
    )
    column_type = F.expr("""CASE
            WHEN fits_string = 0 THEN 'string'
            WHEN fits_bigint = fits_string THEN 'bigint'
            WHEN fits_double = fits_string THEN 'double'
            ELSE 'string'
        END""")
    for name, sql_type in overrides.items():
        column_type = F.when(F.col("column_name") == name, sql_type).otherwise(
            column_type
        )
    valid_count_cases = " ".join(
        f"WHEN '{sql_type}' THEN fits_{sql_type}" for sql_type in _NUMBER_TYPES
    )
    return (
        header_fields.join(type_counts, ["file_id", "pos"], "left")
        .fillna(0)
        .withColumn("column_type", column_type)
        .selectExpr(
            "file_id",
            "pos + 1 AS column_no",
            "column_name",
            "column_type",
            "fits_string AS present_values",
            "missing_values",
            f"fits_string - CASE column_type {valid_count_cases} ELSE fits_string END AS unfit_values",
        )
    )


def summarize_files(validated: DataFrame) -> DataFrame:
    """Summarize each sales file: line counts by verdict, and the total demand and week range of accepted lines."""
    return validated.groupBy("file_id").agg(
        F.expr("count_if(verdict = 'accepted') AS accepted_lines"),
        F.expr("count_if(verdict = 'rejected') AS rejected_lines"),
        F.expr("count_if(verdict = 'skipped') AS skipped_lines"),
        F.expr(
            "coalesce(sum(demand) FILTER (WHERE verdict = 'accepted'), 0) AS demand"
        ),
        F.expr("min(week) FILTER (WHERE verdict = 'accepted') AS first_week"),
        F.expr("max(week) FILTER (WHERE verdict = 'accepted') AS last_week"),
    )


def _with_parsed_values(lines: DataFrame, columns: Sequence[CsvColumn]) -> DataFrame:
    """Add each column's header index as ``<name>_at``, its text as ``<name>_text``, and its typed value."""
    field_indexes = {
        f"{column.name}_at": (
            F.array_position("names", column.header_name or column.name) - 1
        ).cast("int")
        for column in columns
    }
    headers = measured(_parse_headers(lines).withColumns(field_indexes).drop("names"))
    records = _split_lines(
        lookup_join(
            repartition_if_small(lines), headers, ["file_id"], "line_no", like=lines
        )
    )
    text_exprs = [f"{_text(column)} AS {column.name}_text" for column in columns]
    value_exprs = [
        f"{parse_number(f'{column.name}_text', column.sql_type)} AS {column.name}"
        for column in columns
    ]
    return records.selectExpr("*", *text_exprs).selectExpr("*", *value_exprs)


def _text(column: CsvColumn) -> str:
    text_expr = f"trim(get(fields, {column.name}_at))"
    return (
        text_expr
        if column.default is None
        else f"coalesce({text_expr}, '{column.default}')"
    )


def _is_invalid(column: CsvColumn) -> str:
    is_null = f"{column.name} IS NULL"
    return (
        f"{is_null} AND NOT {is_missing(f'{column.name}_text')}"
        if column.nullable
        else is_null
    )


def _pushdown_barrier(*columns: str) -> str:
    """Wrap columns in a generator to block predicate pushdown, which would repeat the parsing for each reference."""
    return f"inline(array(struct({', '.join(columns)})))"


def _split_lines(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", _pushdown_barrier(f"{split_fields('line')} AS fields"))


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the column ``names`` and ``field_count`` of each file with a parseable header."""
    headers = _split_lines(lines.filter("line_no = 1 AND line != ''")).filter(
        "fields IS NOT NULL"
    )
    names_expr = f"transform(fields, field -> {unescape_field('field')})"
    return headers.selectExpr(
        "file_id", f"{names_expr} AS names", "array_size(fields) AS field_count"
    )
