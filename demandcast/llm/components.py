"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.operators.skew import lookup_join, measured


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in the bigint pairs (``a``, ``b``) to ``root``, the smallest node in its component.

    Edges always point from the larger node to the smaller. Each step uses a min with map-side aggregation and a
    salted join, so no single task collects all neighbours of a node. Path lengths halve in every step.
    """
    directed_edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(directed_edges.filter("node > root").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.union(edges.select("root", "root").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = measured(
        edges.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("lowest"))
    )
    return lookup_join(edges, min_roots, ["root"], "node").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_roots = measured(edges.groupBy("node").agg(F.min("root").alias("lowest")))
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, min_roots, ["node"], "root")
        .select(source.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("points") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
