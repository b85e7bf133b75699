from __future__ import annotations

import logging
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql import functions as F

from demandcast.models import boosting
from demandcast.models.boosting import Booster, BoostingSettings, RoundError, best_round
from demandcast.models.demand import (
    ClusterModels,
    DemandModel,
    ModelSpec,
    with_feature_vector,
)
from demandcast.models.importance import permutation_importance
from demandcast.models.scaling import FeatureScaling
from demandcast.models.tuning import RmsleEvaluator
from demandcast.session import create_local_df
from demandcast.sources.folder import COMPLETE_MARKER
from tests.support import (
    to_pandas,
    file_names,
    local_path,
    root_mean_square,
    collect_sorted,
    create_session_with_settings,
)

STUMP_SPEC = ModelSpec(
    features=("x", "noise"), boosting=BoostingSettings(max_rounds=2, max_depth=1)
)


@pytest.fixture(scope="module")
def training(spark):
    """Return data where demand is a step function of ``x``, followed by rows with null features or invalid demand."""
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2, 600)
    noise = rng.random(600)
    demand = np.expm1(1 + 2 * x + rng.normal(0, 0.2, 600))
    rows = [
        *zip(x.tolist(), noise.tolist(), demand.tolist()),
        (None, None, 5.0),
        (1, 0.5, None),
        (1, 0.5, -1.0),
    ]
    schema = "row_id bigint, x int, noise double, demand double"
    return create_local_df(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)], schema
    )


@pytest.fixture(scope="module")
def scaling(training):
    return FeatureScaling.fit(training, STUMP_SPEC.features)


def test_default_boosting_settings():
    assert ModelSpec().boosting == BoostingSettings(
        max_rounds=40,
        patience=5,
        learning_rate=0.3,
        max_depth=10,
        min_leaf_rows=3,
        row_share=0.6,
        feature_share=0.8,
    )


def test_learning_rate_shrinks_each_tree(training, scaling):
    spec = replace(STUMP_SPEC, log_label=False, valid_share=0.0)
    step_df = training.where("row_id < 600").withColumn("demand", F.col("x") * 10.0)
    model = DemandModel.fit(spec.examples(step_df), scaling, spec)
    scored = to_pandas(model.predict(step_df))
    np.testing.assert_allclose(
        scored["demand"] - scored["prediction"],
        0.7**2 * (scored["demand"] - scored["demand"].mean()),
    )


def test_early_stopping_keeps_trees_up_to_best_round(training, scaling):
    spec = replace(
        STUMP_SPEC,
        boosting=BoostingSettings(patience=2, learning_rate=1.0, max_depth=3),
    )
    model = DemandModel.fit(spec.examples(training), scaling, spec)
    curve = model.booster.curve
    best = best_round(model.booster.curve)
    assert [entry.round_no for entry in curve] == list(range(1, best + 3))
    scored = to_pandas(model.predict(spec.examples(training)))
    assert len(scored) == 601
    rmse_by_split = (
        (scored["prediction"] - scored["label"])
        .groupby(scored["is_valid"])
        .apply(root_mean_square)
    )
    assert rmse_by_split.tolist() == pytest.approx(
        [curve[best - 1].train, curve[best - 1].valid]
    )


def test_best_round_picks_earliest_on_tie():
    assert (
        best_round(
            [RoundError(1, 1.0, 0.9), RoundError(2, 0.8, 0.5), RoundError(3, 0.1, 0.5)]
        )
        == 2
    )
    assert best_round([RoundError(1, 1.0, None), RoundError(2, 0.8, None)]) == 2


def test_trees_are_independent_of_validation_labels_and_row_order(training, scaling):
    spec = replace(STUMP_SPEC, boosting=BoostingSettings(max_rounds=1, max_depth=2))
    examples = spec.examples(training)
    altered_examples = examples.withColumn(
        "label", F.expr("IF(is_valid, 99, label)")
    ).repartition(5)
    expected_df, actual_df = (
        DemandModel.fit(df, scaling, spec).predict(training)
        for df in (examples, altered_examples)
    )
    assert collect_sorted(expected_df, "row_id", "prediction") == collect_sorted(
        actual_df, "row_id", "prediction"
    )


def test_fit_is_unaffected_by_repeated_cache_loss(spark, training, scaling, caplog):
    examples = STUMP_SPEC.examples(training)
    reference_model = DemandModel.fit(examples, scaling, STUMP_SPEC)
    # Clear the cache on every logged round to simulate executor loss.
    with caplog.at_level(logging.INFO, "demandcast"), caplog.filtering(
        lambda record: spark.catalog.clearCache()
    ):
        assert (
            DemandModel.fit(examples, scaling, STUMP_SPEC).booster.curve
            == reference_model.booster.curve
        )


def test_fit_updates_predictions_incrementally(training, scaling, monkeypatch):
    tree_counts = []
    original_sum_of = boosting._sum_of
    monkeypatch.setattr(
        boosting,
        "_sum_of",
        lambda *args: tree_counts.append(len(args[1])) or original_sum_of(*args),
    )
    spec = replace(
        STUMP_SPEC, boosting=BoostingSettings(max_rounds=5, patience=None, max_depth=1)
    )
    model = DemandModel.fit(spec.examples(training), scaling, spec)
    assert tree_counts == [1, 1, 1, 1, 1, 5]
    validation = to_pandas(model.predict(spec.examples(training))).query("is_valid")
    assert root_mean_square(
        validation["prediction"] - validation["label"]
    ) == pytest.approx(model.booster.curve[-1].valid)


def test_fit_is_deterministic_across_parallelism_levels(spark, scaling, monkeypatch):
    curves = []
    for cores in (2, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        df = create_session_with_settings(
            spark, {"spark.sql.shuffle.partitions": cores}
        ).range(0, 100_000, 1, cores)
        df = df.selectExpr(
            "id AS row_id",
            "id % 2 AS x",
            "hash(id) / 1e9 AS noise",
            "id % 2 + id % 7 AS demand",
        )
        curves.append(
            DemandModel.fit(STUMP_SPEC.examples(df), scaling, STUMP_SPEC).booster.curve
        )
    np.testing.assert_allclose(*curves, rtol=1e-12)


def test_raw_label_model_supports_rmsle_validation_metric(training, scaling):
    spec = replace(STUMP_SPEC, log_label=False, stop_by_rmsle=True)
    model = DemandModel.fit(spec.examples(training), scaling, spec)
    scored = to_pandas(model.predict(spec.examples(training)))
    log_errors = np.log1p(scored["prediction"].clip(lower=0)) - np.log1p(
        scored["demand"]
    )
    assert len(scored) == 601
    assert root_mean_square(log_errors[scored["is_valid"]]) == pytest.approx(
        model.booster.curve[-1].valid
    )


def test_permutation_importance_is_nonzero_only_for_used_features(training, scaling):
    examples = STUMP_SPEC.examples(training)
    model = DemandModel.fit(examples, scaling, STUMP_SPEC)
    noise, x = ranked = collect_sorted(
        permutation_importance(model, examples),
        "feature",
        "importance",
        "importance_rank",
    )
    assert noise == ("noise", 0, 2) and x[1] > 0.3
    repartitioned_importance = permutation_importance(model, examples.repartition(5))
    assert (
        collect_sorted(
            repartitioned_importance, "feature", "importance", "importance_rank"
        )
        == ranked
    )


def test_sample_share_subsamples_examples(training):
    assert replace(STUMP_SPEC, sample_share=0.1).examples(training).count() == 60


def test_small_clusters_use_global_model_and_resume_refits_only_missing_models(
    training, scaling, folder
):
    spec = replace(STUMP_SPEC, boosting=BoostingSettings(max_rounds=1, max_depth=1))
    examples = spec.examples(training).withColumn(
        "cluster", F.expr("IF(row_id = 0, 1, 0)")
    )
    fitted = ClusterModels.load_or_fit(examples, 3, scaling, spec, folder)
    files_before = {
        name: file_names((folder / name).path) for name in folder.child_names()
    }
    assert list(files_before) == ["all_clusters", "cluster_0"]

    (local_path(folder.path) / "cluster_0" / COMPLETE_MARKER).unlink()
    resumed = ClusterModels.load_or_fit(examples, 3, scaling, spec, folder)
    assert [
        name
        for name in files_before
        if file_names((folder / name).path) != files_before[name]
    ] == ["cluster_0"]
    assert collect_sorted(resumed.predict(examples)) == collect_sorted(
        fitted.predict(examples)
    )


def test_scores_each_row_with_its_cluster_model(training, scaling):
    models = ClusterModels(
        tuple(DemandModel(scaling, Booster(base)) for base in (0.0, 1.0, -3.0))
    )
    forecasts = to_pandas(
        models.forecast(training.withColumn("cluster", F.col("row_id") % 3))
    )
    np.testing.assert_allclose(
        forecasts["demand"], np.expm1([0.0, 1.0, -3.0])[forecasts["cluster"]]
    )


def test_rejects_input_without_cluster_column(training, scaling, folder):
    with pytest.raises(ValueError, match="no 'cluster' column"):
        ClusterModels.load_or_fit(
            STUMP_SPEC.examples(training), 3, scaling, STUMP_SPEC, folder
        )


def test_spark_ml_tuning_selects_lowest_rmsle(training, scaling):
    tree = DecisionTreeRegressor(labelCol="demand")
    param_grid = [{tree.maxDepth: 0}, {tree.maxDepth: 1}]
    tuner = TrainValidationSplit(
        estimator=tree,
        estimatorParamMaps=param_grid,
        evaluator=RmsleEvaluator(),
        seed=1,
    )
    tuned = tuner.fit(with_feature_vector(STUMP_SPEC.examples(training), scaling))
    assert tuned.bestModel.depth == 1
    assert tuned.validationMetrics[1] == pytest.approx(0.2, abs=0.05)


def test_fit_keeps_only_latest_checkpoint_recovers_and_cleans_up(
    spark, training, scaling, caplog
):
    spec = replace(
        STUMP_SPEC, boosting=BoostingSettings(max_rounds=9, patience=None, max_depth=1)
    )
    reference_model = DemandModel.fit(spec.examples(training), scaling, spec)
    checkpoint_dir = local_path(spark.sparkContext.getCheckpointDir())
    checkpoint_counts = []
    existing_checkpoints = set(checkpoint_dir.iterdir())

    def count_checkpoints_and_unpersist(record):
        checkpoint_counts.append(
            len(set(checkpoint_dir.iterdir()) - existing_checkpoints)
        )
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    with caplog.at_level(logging.INFO, "demandcast"), caplog.filtering(
        count_checkpoints_and_unpersist
    ):
        assert (
            DemandModel.fit(spec.examples(training), scaling, spec).booster.curve
            == reference_model.booster.curve
        )
    # One checkpoint holds the binned rows; from round 4 onward, a second holds their predictions.
    assert checkpoint_counts == [1] * 3 + [2] * 6
    assert set(checkpoint_dir.iterdir()) <= existing_checkpoints
