"""Tables and models shared across jobs. Each is built on first use and reused once it is fully written."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.hashing import table_checksum
from demandcast.lineage import materialize
from demandcast.models.clustering import Clusters, ClusterSpec
from demandcast.models.components import Components
from demandcast.models.demand import ClusterModels, DemandModel, ModelSpec
from demandcast.models.online import OnlineModel, OnlineSpec
from demandcast.models.scaling import FeatureScaling
from demandcast.operators.baseline import Lookups, mean_lookups
from demandcast.operators.cleaning import filter_weeks
from demandcast.operators.dimensions import (
    count_depot_sales,
    mean_prices,
    parse_depots,
    parse_products,
    price_products,
    compute_town_activity,
)
from demandcast.operators.features import (
    Dimensions,
    get_affected_lag_features,
    requests_with_lags,
    sales_with_lags,
)
from demandcast.operators.panel import lag_features
from demandcast.plans.project import Project
from demandcast.schema import CELL_KEYS, FEATURES
from demandcast.session import run_concurrently
from demandcast.sources.folder import Folder
from demandcast.sources.partitioned import PartitionedTable, UpsertTable

SALES_INPUTS = ("sales_history",)
FEATURE_INPUTS = (*SALES_INPUTS, "product_catalog", "depot_towns")


def products(project: Project) -> DataFrame:
    """Return the sold products with their attributes and price."""
    return project.stored("products", [*SALES_INPUTS, "product_catalog"]).read_or_build(
        lambda: price_products(
            parse_products(project.table("product_catalog")), mean_prices(project.sales)
        )
    )


def towns(project: Project) -> DataFrame:
    """Return the depots with their town IDs."""
    return project.stored("towns", ["depot_towns"]).read_or_build(
        lambda: parse_depots(project.table("depot_towns"))
    )


def activity(project: Project) -> DataFrame:
    """Return the depots in towns with sales, each with its town's activity count."""
    return project.stored("activity", [*SALES_INPUTS, "depot_towns"]).read_or_build(
        lambda: compute_town_activity(
            count_depot_sales(project.sales), parse_depots(project.table("depot_towns"))
        )
    )


def dimensions(project: Project) -> Dimensions:
    """Return the product and activity dimension tables."""
    return Dimensions(
        *run_concurrently(
            project.spark, [partial(products, project), partial(activity, project)]
        )
    )


def lookups(project: Project) -> Lookups:
    """Return the three lookup tables for the baseline forecast."""
    return load_or_build_lookups(project.stored("lookups", SALES_INPUTS), project.sales)


def load_or_build_lookups(folder: Folder, sales_df: DataFrame) -> Lookups:
    """Load the lookup tables from ``folder``, building any missing or incomplete ones from ``sales_df``."""
    return mean_lookups(
        sales_df,
        lambda level, totals_df: (folder / level).read_or_build(lambda: totals_df),
    )


def training_folder(project: Project) -> Folder:
    """Return the location of the :func:`training` table, which is partitioned by week."""
    return project.stored("training", FEATURE_INPUTS, project.lags)


def training(project: Project, weeks: Sequence[int] | None = None) -> DataFrame:
    """Return the feature table for ``weeks`` (default: the training weeks), building only missing partitions."""

    def build_partitions(missing_weeks: list[int]) -> DataFrame:
        steps = [
            partial(dimensions, project),
            partial(sales_with_lags, project.sales, missing_weeks, project.lags),
        ]
        dim_tables, lagged_df = run_concurrently(project.spark, steps)
        return dim_tables.attach(lagged_df, "row_id")

    return PartitionedTable(training_folder(project)).read_or_build(
        weeks or project.calendar.training_weeks, build_partitions
    )


def lag_table(project: Project, on_time: DataFrame, late: DataFrame) -> UpsertTable:
    """Return the lag features per product, client and week, kept in sync with the sales history by upserts.

    The initial load uses the ``on_time`` sales, then upserts the rows affected by ``late``. Later calls recompute
    only product-client pairs with new sales. If previously processed sales have changed, the table is rebuilt.
    """
    sales_df = project.sales
    folder = project.growing("lag_features", project.lags)

    def checksum_up_to(row_id: int) -> str:
        return (
            sales_df.filter(F.col("row_id") <= row_id)
            .select(table_checksum("*"))
            .first()[0]
        )

    with folder.build_lock():
        table = UpsertTable(folder, CELL_KEYS)
        watermark = folder.read_note("seen.json")
        last_row_id = sales_df.selectExpr("coalesce(max(row_id), 0)").first()[0]
        version = max(table.versions(), default=-1) + 1
        if not watermark or watermark["digest"] != checksum_up_to(
            watermark["last_row_id"]
        ):
            folder.write_json("seen.json", None)
            table.restart(lag_features(on_time, project.lags), version)
            table.upsert(
                get_affected_lag_features(late, sales_df, project.lags), version + 1
            )
        elif last_row_id > watermark["last_row_id"]:
            new_sales_df = sales_df.filter(F.col("row_id") > watermark["last_row_id"])
            table.upsert(
                get_affected_lag_features(new_sales_df, sales_df, project.lags), version
            )
        else:
            return table
        folder.write_json(
            "seen.json",
            {"last_row_id": last_row_id, "digest": checksum_up_to(last_row_id)},
        )
        return table


def request_features(
    project: Project, weeks: Sequence[int] | None = None, *, keep_all: bool = True
) -> DataFrame:
    """Add features to the requests for ``weeks`` (default: the forecast weeks), materialized for this run only."""
    requests_df = filter_weeks(
        project.requests, weeks or project.calendar.forecast_weeks
    )
    steps = [
        partial(dimensions, project),
        partial(requests_with_lags, project.sales, requests_df, project.lags),
    ]
    dim_tables, lagged_df = run_concurrently(project.spark, steps)
    return materialize(dim_tables.attach(lagged_df, "id", keep_all=keep_all))


def fitted_artifact_folder(project: Project, name: str, *options: object) -> Folder:
    """Return the location of an artifact fitted on the training table."""
    return project.stored(
        name, FEATURE_INPUTS, project.calendar.training_weeks, project.lags, *options
    )


def scaling(project: Project, features: Sequence[str] = FEATURES) -> FeatureScaling:
    """Return the means, standard deviations and maxima of the ``features`` available in the training table."""
    feature_names = project.lags.available(features)
    return fitted_artifact_folder(project, "scaling", feature_names).load_or_fit(
        FeatureScaling.load,
        lambda: FeatureScaling.fit(training(project), feature_names),
    )


def components(project: Project) -> Components:
    """Load or fit all principal components of the training features."""
    return fitted_artifact_folder(project, "components").load_or_fit(
        Components.load, lambda: Components.fit(training(project), scaling(project))
    )


def clusters(project: Project, spec: ClusterSpec) -> Clusters:
    """Load or fit the clustering model for the training rows."""
    return fitted_artifact_folder(project, "clusters", spec).load_or_fit(
        Clusters.load,
        lambda: Clusters.fit(training(project), components(project), spec),
    )


def labelled_training(project: Project, spec: ClusterSpec) -> DataFrame:
    """Return the training table with each row's ``cluster`` assignment."""
    clustering_model = clusters(project, spec)
    return fitted_artifact_folder(
        project, "labelled_training", clustering_model.centroids
    ).read_or_build(
        lambda: clustering_model.label(training(project)).drop("scores", "distances")
    )


def model_folder(project: Project, spec: ModelSpec) -> Folder:
    """Return the location where :func:`demand_model` is saved."""
    return fitted_artifact_folder(project, "trees", spec)


def demand_model(project: Project, spec: ModelSpec) -> DemandModel:
    """Load or fit a single boosted-tree model on all training rows."""
    return model_folder(project, spec).load_or_fit(
        DemandModel.load,
        lambda: DemandModel.fit(
            spec.examples(training(project)), scaling(project, spec.features), spec
        ),
    )


def cluster_models(
    project: Project, cluster_spec: ClusterSpec, spec: ModelSpec
) -> ClusterModels:
    """Load or fit one boosted-tree model per cluster.

    The cache key includes the centroids, so the models are never reused with a different clustering.
    """
    centroids = clusters(project, cluster_spec).centroids
    examples = spec.examples(labelled_training(project, cluster_spec))
    folder = fitted_artifact_folder(project, "cluster_trees", centroids, spec)
    return ClusterModels.load_or_fit(
        examples, len(centroids), scaling(project, spec.features), spec, folder
    )


def online_model(project: Project, spec: OnlineSpec) -> OnlineModel:
    """Return the online model, with its state after each epoch."""
    learner = spec.learner(project.calendar)
    return OnlineModel(
        learner,
        learner.train(
            project.sales, spec.epochs, project.stored("online", SALES_INPUTS, learner)
        ),
    )
