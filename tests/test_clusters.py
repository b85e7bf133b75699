"""Test scaling, PCA and clustering against NumPy reference results computed on the collected rows."""

from __future__ import annotations

import numpy as np
import pytest
from demandcast.models.scaling import FeatureScaling
from demandcast.plans import clusters, stored
from demandcast.plans.project import Project
from demandcast.schema import FEATURES
from demandcast.session import create_local_df
from tests.support import to_pandas, physical_plan, collect_sorted


def standardized(features):
    stddev = features.std(ddof=0).where(features.nunique() > 1)
    return ((features - features.mean()) / stddev).fillna(0).to_numpy()


def distances(points, centroids):
    return np.linalg.norm(points[:, None] - np.asarray(centroids), axis=2)


@pytest.fixture(scope="module")
def training(spark, tiny_data):
    return to_pandas(stored.training(Project(spark, tiny_data))).sort_values("row_id")[
        list(FEATURES)
    ]


@pytest.fixture(scope="module")
def points(training):
    return standardized(training.fillna(training.mean()))


@pytest.fixture(scope="module")
def basis(points):
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    signs = np.sign(
        components[np.arange(len(components)), np.abs(components).argmax(axis=1)]
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (
        components * signs[:, None],
        variance_ratios[: np.searchsorted(variance_ratios.cumsum(), 0.9) + 1],
    )


def test_pca_selects_fewest_components_meeting_variance_threshold(
    spark, tiny_data, basis
):
    components, variance_ratios = basis
    actual = to_pandas(clusters.pca_by_variance(spark, tiny_data))
    loadings = actual.pivot(index="component", columns="feature", values="loading")[
        list(FEATURES)
    ]
    np.testing.assert_allclose(loadings, components[: len(variance_ratios)], atol=1e-9)
    by_component = actual.groupby("component")[
        ["variance_share", "cumulative_share"]
    ].first()
    np.testing.assert_allclose(
        by_component.T, [variance_ratios, variance_ratios.cumsum()]
    )


def test_five_component_pca_scores_match_numpy(spark, tiny_data, points, basis):
    scores = (
        to_pandas(clusters.pca_five_scores(spark, tiny_data))
        .set_index("row_id")
        .sort_index()
    )
    np.testing.assert_allclose(scores, points @ basis[0][:5].T, atol=1e-8)


def test_centroids_equal_mean_of_assigned_points(spark, tiny_data, points, basis):
    cluster_rows = collect_sorted(clusters.fit_clusters(spark, tiny_data))
    centroids = [centroid for _, centroid, *_ in cluster_rows]
    assert len(centroids) == 3 and centroids == sorted(centroids)
    scores = points @ basis[0][: len(basis[1])].T
    centroid_distances = distances(scores, centroids)
    for cluster, centroid, row_count, squared_distance in cluster_rows:
        is_member = centroid_distances.argmin(axis=1) == cluster
        assert row_count == is_member.sum()
        assert squared_distance == pytest.approx(
            (centroid_distances[is_member, cluster] ** 2).sum()
        )
        np.testing.assert_allclose(centroid, scores[is_member].mean(axis=0), atol=0.01)
    assert [
        row[1] for row in collect_sorted(clusters.fit_clusters(spark, tiny_data))
    ] == centroids


def test_labelling_adds_cluster_column_and_preserves_features(
    spark, tiny_data, training, points, basis
):
    labelled = to_pandas(
        clusters.cluster_labelled_training_set(spark, tiny_data)
    ).sort_values("row_id")
    np.testing.assert_array_equal(labelled[list(FEATURES)], training)
    scores = points @ basis[0][:5].T
    labels = labelled["cluster"].to_numpy()
    means = [scores[labels == cluster].mean(axis=0) for cluster in range(3)]
    assert (distances(scores, means).argmin(axis=1) == labels).mean() >= 0.99


def fit_edge_case_features(spark, values):
    rows = [
        (row_id, value, 0.1, None, -(value or 0.0) - 1)
        for row_id, value in enumerate(values)
    ]
    df = create_local_df(
        spark,
        rows,
        "row_id bigint, gappy double, constant double, absent double, negative double",
    )
    return df, FeatureScaling.fit(df, df.columns[1:])


def test_scaling_handles_partly_null_constant_all_null_and_negative_features(spark):
    df, scaling = fit_edge_case_features(spark, [1.0, 3.0, None, float("inf")])
    sqrt_two = pytest.approx(2**0.5)
    assert [
        (abs(row[1]), *row[2:4]) for row in collect_sorted(scaling.standardize(df))
    ] == [
        (sqrt_two, 0, 0),
        (sqrt_two, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
    ]
    assert collect_sorted(scaling.scale_by_max(df))[:3] == [
        (0, 1 / 3, 1, 0, 2),
        (1, 1, 1, 0, 4),
        (2, 2 / 3, 1, 0, 1),
    ]


def test_wide_feature_aggregation_uses_whole_stage_codegen(spark, monkeypatch):
    df = spark.range(3).selectExpr(
        *(f"id * {factor} AS x{factor}" for factor in range(17))
    )
    summary_dfs = []
    original_first = type(df).first
    monkeypatch.setattr(
        type(df), "first", lambda self: summary_dfs.append(self) or original_first(self)
    )
    scaling = FeatureScaling.fit(df, df.columns)
    actual_stats = [
        (feature.mean, feature.deviation, feature.maximum)
        for feature in scaling.features
    ]
    np.testing.assert_allclose(
        actual_stats, np.outer(range(17), [1, (2 / 3) ** 0.5, 2])
    )
    assert scaling.row_count == 3 and scaling.names == df.columns and summary_dfs
    for summary_df in summary_dfs:
        summary_df.collect()
        assert "*(1) HashAggregate" in physical_plan(summary_df)
