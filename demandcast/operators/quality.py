"""Data quality checks to run before training and forecasting: sales history issues and unmatched requests."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.measures import unit_price
from demandcast.lineage import materialize
from demandcast.operators.baseline import Lookups, backoff_means
from demandcast.operators.dimensions import select_depots_with_town
from demandcast.operators.features import Dimensions
from demandcast.operators.skew import lookup_join, measured
from demandcast.schema import PAIR_KEYS
from demandcast.session import run_concurrently, create_local_df


def flag_late_sales(sales: DataFrame) -> DataFrame:
    """Add ``is_late``: whether a sale of a later week arrived before this one.

    A sale is late if and only if its ``row_id`` exceeds the minimum ``row_id`` of any later week, so one
    cutoff per week replaces a running maximum over the whole table.
    """
    first_row_ids = sorted(
        sales.groupBy("week").agg(F.min("row_id")).collect(), reverse=True
    )
    cutoffs, cutoff = [], None
    for week, first_row_id in first_row_ids:
        cutoffs.append((week, cutoff))
        cutoff = first_row_id if cutoff is None else min(cutoff, first_row_id)
    cutoffs_df = F.broadcast(
        create_local_df(sales.sparkSession, cutoffs, "week int, _deadline bigint")
    )
    return sales.join(cutoffs_df, "week").selectExpr(
        *sales.columns, "coalesce(row_id > _deadline, false) AS is_late"
    )


def count_history_issues(
    sales: DataFrame, catalog: DataFrame, depots: DataFrame
) -> DataFrame:
    """Count the sales that feature generation will drop, skip or double-count, by week and issue type."""
    dedup_cols = [name for name in sales.columns if name != "row_id"]
    deduplicated = (
        flag_late_sales(sales)
        .groupBy(*dedup_cols)
        .agg(
            F.count("*").alias("copies"),
            F.count_if("is_late").alias("late"),
            F.min("row_id").alias("row_id"),
        )
    )
    key_tables = {
        "no_town": select_depots_with_town(depots).select("depot_id"),
        "no_product": catalog.select("product_id"),
    }
    flagged = _flag_missing_keys(deduplicated, key_tables, "row_id", like=sales)
    checks = {
        "missing_demand": F.isnull("demand"),
        "negative_demand": F.col("demand") < 0,
        "no_unit_price": F.isnull(unit_price()),
        "no_town": F.col("no_town"),
        "no_product": F.col("no_product"),
    }
    copies = F.col("copies")
    return flagged.groupBy("week").agg(
        F.sum(copies).alias("row_count"),
        *(
            F.sum(F.when(condition, copies).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ),
        F.sum(copies - 1).alias("repeated_rows"),
        F.sum("late").alias("late_rows"),
    )


def count_unmatched_requests(
    requests: DataFrame, sales: DataFrame, lookups: Lookups, dimensions: Dimensions
) -> DataFrame:
    """Count the requests with no match in the sales history or the dimensions, by week and ``match_level``."""
    pairs = materialize(sales.select(*PAIR_KEYS).distinct())
    distinct_key_jobs = [
        partial(measured, pairs.select(key).distinct())
        for key in ("client_id", "product_id")
    ]
    clients, products = run_concurrently(sales.sparkSession, distinct_key_jobs)
    key_tables = {
        "new_client": clients,
        "new_product": products,
        "new_pair": pairs,
        "no_activity": dimensions.activity.select("depot_id"),
        "no_attributes": dimensions.products.select("product_id"),
    }
    flagged = backoff_means(
        _flag_missing_keys(requests, key_tables, "id", like=requests),
        lookups,
        like=requests,
    )
    return flagged.groupBy("week", "match_level").agg(
        F.count("*").alias("requests"),
        *(F.count_if(flag).alias(flag) for flag in key_tables),
    )


def _flag_missing_keys(
    df: DataFrame, key_tables: Mapping[str, DataFrame], row_key: str, like: DataFrame
) -> DataFrame:
    """Add a flag for each named table of distinct keys, true where the row's key is missing from that table."""
    for flag, keys_df in key_tables.items():
        df = lookup_join(
            df,
            keys_df.withColumn(flag, F.lit(False)),
            keys_df.columns,
            row_key,
            like=like,
        )
    return df.fillna(dict.fromkeys(key_tables, True))


def summarize_member_usage(
    sales: DataFrame, requests: DataFrame, products: DataFrame, depots: DataFrame
) -> DataFrame:
    """Summarize every product and depot that appears in any input table.

    Each row shows whether the member is in its dimension table, its label, and its sales and request counts.
    """
    unpivot_expr = (
        "stack(2, 'product', product_id, 'depot', depot_id) AS (kind, member_id)"
    )
    sources = [
        sales.selectExpr(unpivot_expr, "true AS sold"),
        requests.selectExpr(unpivot_expr, "true AS asked"),
        products.selectExpr(
            "'product' AS kind",
            "product_id AS member_id",
            "true AS listed",
            "product_name AS label",
        ),
        depots.selectExpr(
            "'depot' AS kind",
            "depot_id AS member_id",
            "true AS listed",
            "town AS label",
            "province",
        ),
    ]
    by_member = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sources
    ).groupBy("kind", "member_id")
    return by_member.agg(
        F.expr("count(listed) > 0 AS is_listed"),
        *(
            F.expr(f"nullif(get(collect_list({column}), 0), '') AS {column}")
            for column in ("label", "province")
        ),
        F.count("sold").alias("history_rows"),
        F.count("asked").alias("requests"),
    )
