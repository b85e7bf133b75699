"""Jobs for feature scaling, principal component analysis (PCA) and clustering."""

from __future__ import annotations

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from demandcast.models.clustering import ClusterSpec
from demandcast.models.components import correlation_matrix
from demandcast.models.scaling import standardize_within_weeks
from demandcast.plans import stored
from demandcast.plans.project import Project
from demandcast.schema import FEATURES
from demandcast.session import run_concurrently, create_local_df

# Added to the standard deviation to avoid amplifying near-constant features.
MIN_STDDEV = 1e-5

FIVE_COMPONENTS = ClusterSpec(components=5)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the training features to zero mean and unit variance after mean imputation."""
    project = Project(spark, data_dir)
    return (
        stored.scaling(project)
        .standardize(stored.training(project))
        .select("row_id", *FEATURES)
    )


def scale_features_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each training feature by its maximum after mean imputation."""
    project = Project(spark, data_dir)
    return (
        stored.scaling(project)
        .scale_by_max(stored.training(project))
        .select("row_id", *FEATURES)
    )


def standardize_request_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of each forecast week using that week's means and standard deviations."""
    project = Project(spark, data_dir)
    steps = [
        partial(stored.scaling, project),
        partial(stored.request_features, project, keep_all=False),
    ]
    scaling, features = run_concurrently(spark, steps)
    return standardize_within_weeks(
        scaling.fill(features), FEATURES, MIN_STDDEV
    ).select("id", "week", *FEATURES)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the training features to identify redundancy."""
    project = Project(spark, data_dir)
    scaling = stored.scaling(project)
    matrix = (
        correlation_matrix(stored.training(project), scaling).tolist()
        if scaling.row_count
        else []
    )
    correlations = [
        (a, b, value)
        for a, row in zip(FEATURES, matrix)
        for b, value in zip(FEATURES, row)
    ]
    return create_local_df(
        spark, correlations, "feature_a string, feature_b string, correlation double"
    )


def pca_by_variance(
    spark: SparkSession, data_dir: str, variance_share: float = 0.9
) -> DataFrame:
    """Fit and store a PCA model, and return the fewest components that explain ``variance_share`` of the variance."""
    pca = stored.components(Project(spark, data_dir)).covering(variance_share)
    variance_ratios = pca.shares.tolist()
    components = enumerate(
        zip(
            pca.loadings.tolist(),
            variance_ratios,
            accumulate(variance_ratios),
            strict=True,
        ),
        start=1,
    )
    rows = [
        (component, feature, loading, ratio, cumulative_ratio)
        for component, (loadings, ratio, cumulative_ratio) in components
        for feature, loading in zip(FEATURES, loadings, strict=True)
    ]
    return create_local_df(
        spark,
        rows,
        "component int, feature string, loading double, variance_share double, cumulative_share double",
    )


def pca_five_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every training row onto the first five principal components."""
    project = Project(spark, data_dir)
    pca = stored.components(project).leading(5)
    return pca.project(stored.training(project)).select("row_id", *pca.columns)


def fit_clusters(
    spark: SparkSession, data_dir: str, clustering: ClusterSpec = ClusterSpec()
) -> DataFrame:
    """Fit and store a k-means model on the training rows, and return each cluster's centroid, size and spread."""
    project = Project(spark, data_dir)
    return stored.clusters(project, clustering).describe(stored.training(project))


def assign_request_clusters(
    spark: SparkSession, data_dir: str, clustering: ClusterSpec = ClusterSpec()
) -> DataFrame:
    """Assign each request to the nearest training cluster, standardizing features within each week."""
    project = Project(spark, data_dir)
    steps = [
        partial(stored.clusters, project, clustering),
        partial(stored.request_features, project),
    ]
    clusters, features = run_concurrently(spark, steps)
    return clusters.label_within_weeks(features).select(
        "id", "week", "scores", "distances", "cluster"
    )


def cluster_labelled_training_set(
    spark: SparkSession, data_dir: str, clustering: ClusterSpec = FIVE_COMPONENTS
) -> DataFrame:
    """Store the training table with cluster labels, fitted on five principal components by default."""
    return stored.labelled_training(Project(spark, data_dir), clustering)
