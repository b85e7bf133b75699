"""Profiles of the full sales history: per-product averages, product reach and key cardinalities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.hashing import CROSS_SIZES, choices
from demandcast.schema import FIVE_KEYS

REACH_KEYS = {
    "depot_num": "depot_id",
    "channel_num": "channel_id",
    "route_num": "route_id",
    "client_num": "client_id",
}

# HyperLogLog with 2^14 registers: a standard error of 0.8%, and nearly exact at low cardinalities.
_SKETCH_BITS = 14


def mean_sales(sales: DataFrame) -> DataFrame:
    """Compute the row count, mean demand and mean units sold for each product in ``sales``."""
    return sales.groupBy("product_id").agg(
        F.count("*").alias("row_count"),
        F.avg("demand").alias("mean_demand"),
        F.avg("units_sold").alias("mean_sales"),
    )


def compute_exact_reach(sales: DataFrame) -> DataFrame:
    """Count the distinct depots, channels, routes and clients for each product in ``sales``.

    Spark first deduplicates by product and value, so even the best-selling product is spread across all tasks.
    """
    return sales.groupBy("product_id").agg(
        *(F.count_distinct(key).alias(name) for name, key in REACH_KEYS.items())
    )


def estimate_reach(sales: DataFrame) -> DataFrame:
    """Approximate :func:`compute_exact_reach` with fixed-size sketches, so more clients do not enlarge the shuffle."""
    estimates = (
        F.expr(_approx_distinct_expr([key])).alias(name)
        for name, key in REACH_KEYS.items()
    )
    return sales.groupBy("product_id").agg(F.count("*").alias("row_count"), *estimates)


def estimate_key_cardinalities(sales: DataFrame, slot_count: int) -> DataFrame:
    """Estimate the cardinality of each key and feature cross, and its load factor for ``slot_count`` hash slots."""
    struct_exprs = ", ".join(
        f"struct('{'+'.join(keys)}' AS key_names, {len(keys)} AS key_count, "
        f"{_approx_distinct_expr(keys)} AS distinct_values)"
        for keys in choices(FIVE_KEYS, (1, *CROSS_SIZES))
    )
    estimates = sales.selectExpr(f"array({struct_exprs}) AS entries").select(
        F.inline("entries")
    )
    return estimates.withColumn("slot_load", F.col("distinct_values") / slot_count)


def _approx_distinct_expr(keys: Sequence[str]) -> str:
    return f"hll_sketch_estimate(hll_sketch_agg(xxhash64({', '.join(keys)}), {_SKETCH_BITS}))"
