"""Feature drift between the training data and the requests to be scored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.ordering import compute_exact_quantiles
from demandcast.session import create_local_df

NUM_BINS = 10

# A value must exceed a bin edge by more than this, so floating-point error in a sum cannot change a row's bin.
_EDGE_TOLERANCE = 1e-6

# Lower bound on bin fractions, which keeps the PSI finite when a bin is empty.
_MIN_BIN_FRACTION = 1e-4

_REPORT_SCHEMA = (
    "week int, feature string, edges array<double>, training_counts array<bigint>, request_counts array<bigint>, "
    "drift double"
)


def feature_drift(
    training: DataFrame, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and request week. Empty if ``training`` is empty.

    Bin edges are the exact deciles of the training values, with an extra final bin for nulls. As a rule of
    thumb, a ``drift`` below 0.1 is negligible and one above 0.25 should be investigated.
    """
    edges = compute_exact_quantiles(training, features, NUM_BINS)
    expected = _compute_histograms(training.withColumn("week", F.lit(0)), edges)
    actual = _compute_histograms(requests, edges) if expected else {}
    report = [
        (
            week,
            name,
            edges[name],
            expected[0, name],
            counts,
            _population_stability_index(expected[0, name], counts),
        )
        for (week, name), counts in sorted(actual.items())
    ]
    return create_local_df(training.sparkSession, report, _REPORT_SCHEMA)


def _compute_histograms(
    df: DataFrame, edges: Mapping[str, Sequence[float]]
) -> dict[tuple[int, str], list[int]]:
    """Return the row count of each bin, keyed by week and feature."""
    bin_cols = []
    for name, feature_edges in edges.items():
        edges_exceeded = sum(
            (
                (F.col(name) - edge > _EDGE_TOLERANCE).cast("int")
                for edge in feature_edges
            ),
            F.lit(0),
        )
        bin_cols.append(
            F.when(F.isnull(name), NUM_BINS).otherwise(edges_exceeded).alias(name)
        )
    binned = df.select("week", *bin_cols).unpivot("week", list(edges), "feature", "bin")
    histograms: dict[tuple[int, str], list[int]] = {}
    for week, name, bin_index, count in (
        binned.groupBy("week", "feature", "bin").count().collect()
    ):
        histograms.setdefault((week, name), [0] * (NUM_BINS + 1))[bin_index] = count
    return histograms


def _population_stability_index(
    expected: Sequence[int], actual: Sequence[int]
) -> float:
    expected_dist, actual_dist = (
        np.maximum(np.divide(counts, sum(counts)), _MIN_BIN_FRACTION)
        for counts in (expected, actual)
    )
    return float((actual_dist - expected_dist) @ np.log(actual_dist / expected_dist))
