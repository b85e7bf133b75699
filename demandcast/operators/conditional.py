"""Mean demand of the sales that match a request's keys, ignoring keys whose value never occurs in the sales.

Requests are never joined to raw sales. Each is assigned a *pattern*, a bitmask of its ignored keys with at
most 32 possible values, and sales are aggregated once for each pattern that occurs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.operators.skew import lookup_join, measured
from demandcast.schema import FIVE_KEYS
from demandcast.session import run_concurrently

# Patterns use the same bit layout as ``grouping_id``: one bit is set for each omitted key.
_KEY_BITS = {key: 1 << position for position, key in enumerate(reversed(FIVE_KEYS))}


def conditional_means(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``keys_used``, ``matched_rows`` and mean ``demand`` per request. The mean is null if nothing matches."""
    series = materialize(
        sales.groupBy(*FIVE_KEYS).agg(
            F.count("demand").alias("matched_rows"), F.sum("demand").alias("demand_sum")
        )
    )
    masked_requests = materialize(_with_patterns(requests, series))
    partial_requests = masked_requests.filter("pattern != 0")
    patterns = [
        row.pattern for row in partial_requests.select("pattern").distinct().collect()
    ]
    client_patterns = [
        pattern for pattern in patterns if not pattern & _KEY_BITS["client_id"]
    ]
    cross_client_patterns = [
        pattern for pattern in patterns if pattern not in client_patterns
    ]

    totals = series.withColumn("pattern", F.lit(0))
    if cross_client_patterns:
        totals = totals.unionByName(_totals_by_pattern(series, cross_client_patterns))
    if client_patterns:
        # Grouping by client yields nearly one row per series, so aggregate only the clients that need it.
        clients = partial_requests.select("client_id").distinct()
        keyed_series = series.withColumn("series", F.xxhash64(*FIVE_KEYS))
        client_series = lookup_join(
            keyed_series, clients, ["client_id"], "series", "left_semi"
        )
        totals = totals.unionByName(_totals_by_pattern(client_series, client_patterns))

    return lookup_join(
        masked_requests, totals, ["pattern", *FIVE_KEYS], "id"
    ).selectExpr(
        "id",
        f"{len(FIVE_KEYS)} - bit_count(pattern) AS keys_used",
        "coalesce(matched_rows, 0) AS matched_rows",
        "try_divide(demand_sum, matched_rows) AS demand",
    )


def _with_patterns(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Add each request's ``pattern`` and replace its unseen key values with 0."""
    distinct_values = [
        series.select(key).distinct().withColumn(f"{key}_seen", F.lit(True))
        for key in FIVE_KEYS
    ]
    key_lookups = run_concurrently(
        series.sparkSession, [partial(measured, values) for values in distinct_values]
    )
    flagged = requests
    for key, values in zip(FIVE_KEYS, key_lookups, strict=True):
        flagged = lookup_join(flagged, values, [key], "id", like=requests)
    pattern_expr = " + ".join(
        f"IF({key}_seen, 0, {bit})" for key, bit in _KEY_BITS.items()
    )
    key_exprs = (f"IF({key}_seen, {key}, 0) AS {key}" for key in FIVE_KEYS)
    return flagged.selectExpr("id", f"{pattern_expr} AS pattern", *key_exprs)


def _totals_by_pattern(series: DataFrame, patterns: Sequence[int]) -> DataFrame:
    grouping_sets = [
        [key for key in FIVE_KEYS if not pattern & _KEY_BITS[key]]
        for pattern in patterns
    ]
    totals = series.groupingSets(grouping_sets, *FIVE_KEYS).agg(
        F.grouping_id().cast("int").alias("pattern"),
        F.sum("matched_rows").alias("matched_rows"),
        F.sum("demand_sum").alias("demand_sum"),
    )
    return totals.fillna(0, list(FIVE_KEYS))
