"""Helpers for processing narrow projections of a DataFrame and joining the results back to the full rows.

IDs may be null or duplicated, so rows are identified by a ``key`` derived from their content. Input columns may have
any name, so temporary column names are chosen to avoid collisions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.operators.skew import HotKeys, lookup_join, salted_join

_DUPLICATES_PER_CHUNK = 1024


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(column(name), F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` as needed to avoid colliding with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def row_key(id_col: str, *other_cols: str) -> Column:
    """Build a key from the integer ID and a 64-bit hash of the ID and other columns. Distinct IDs never collide."""
    row_id = F.coalesce(column(id_col).cast("long"), F.lit(0))
    return F.struct(
        row_id.alias("id"), _hash_columns(0, [id_col, *other_cols]).alias("digest")
    )


def row_digest(*cols: str) -> Column:
    """Return a 128-bit digest of the given columns as a struct of the bigints ``high`` and ``low``."""
    return F.struct(
        _hash_columns(1, cols).alias("high"), _hash_columns(2, cols).alias("low")
    )


def lookup_by_digest(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_col: str,
    how: str = "left",
) -> DataFrame:
    """Perform a null-safe join to a materialized lookup table with one row per join key.

    Keys may be of any type and may be skewed. A small lookup table is broadcast. Otherwise, hot keys are salted
    using ``salt_col``.
    """
    digest_cols = {
        unique_column_name(df, f"_{field}"): row_digest(*on)[field]
        for field in ("high", "low")
    }
    return lookup_join(
        df.withColumns(digest_cols),
        lookup_df.withColumns(digest_cols).drop(*on),
        list(digest_cols),
        salt_col,
        how,
    ).drop(*digest_cols)


def attach(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` (at most one row per ``key``), using a shuffle hash join to avoid sorting wide rows."""
    key_col = unique_column_name(df, "_key")
    struct_col = unique_column_name(df, "_fields")
    packed_df = _pack_struct(results, key_col, struct_col).hint("shuffle_hash")
    return _unpack_struct(
        df.join(packed_df, key == F.col(key_col), "left").drop(key_col), struct_col
    )


def enumerate_occurrences(df: DataFrame, id_col: str, **values: Column) -> DataFrame:
    """Project each row to its ``key``, an ``occurrence`` number that distinguishes duplicates, and ``values``.

    Duplicates are counted before the shuffle and numbered in chunks, so a heavily duplicated row is not expanded
    by a single task.
    """
    value_cols = [value.alias(name) for name, value in values.items()]
    counts = (
        df.select(row_key(id_col, *df.columns).alias("key"), *value_cols)
        .groupBy("key", *values)
        .count()
    )
    chunks = counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "count", F.lit(_DUPLICATES_PER_CHUNK)))
    )
    occurrences = F.sequence(
        "first", F.least(F.col("first") + _DUPLICATES_PER_CHUNK - 1, "count")
    )
    return chunks.repartition("key", "first").select(
        "key", F.explode(occurrences).alias("occurrence"), *values
    )


def join_by_row_key(df: DataFrame, id_col: str, selected_df: DataFrame) -> DataFrame:
    """Join each row of ``selected_df`` to the row of ``df`` whose full content produces the same ``key``.

    The result includes the non-key columns of ``selected_df``. Frequently selected keys are salted to avoid skew.
    """
    key_col, struct_col, salt_col = (
        unique_column_name(df, base_name) for base_name in ("_key", "_fields", "_salt")
    )
    materialized_df = materialize(
        selected_df.withColumn(salt_col, F.monotonically_increasing_id())
    )
    # The materialized key has nullable fields. Cast up front, as an implicit cast in the join would add a shuffle.
    key = row_key(id_col, *df.columns).cast(materialized_df.schema["key"].dataType)
    deduped_df = df.withColumn(key_col, key).dropDuplicates([key_col])
    packed_df = _pack_struct(materialized_df, key_col, struct_col, salt_col)
    hot_keys = HotKeys.find(packed_df, [f"{key_col}.digest"], row_key=salt_col)
    return _unpack_struct(
        salted_join(packed_df, deduped_df, [key_col], hot_keys, salt_col, "inner").drop(
            key_col, salt_col
        ),
        struct_col,
    )


def _hash_columns(seed: int, cols: Sequence[str]) -> Column:
    values = map(column, cols)
    return F.xxhash64(
        F.lit(seed),
        *(part for value in values for part in (value.isNull(), value.cast("string"))),
    )


def _pack_struct(
    results: DataFrame, key_col: str, name: str, *passthrough_cols: str
) -> DataFrame:
    fields = F.struct(*results.drop("key", *passthrough_cols).columns)
    return results.select(
        F.col("key").alias(key_col), fields.alias(name), *passthrough_cols
    )


def _unpack_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
