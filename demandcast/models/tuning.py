"""Cross-validation, hyperparameter tuning and model comparison on held-out sales."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.errors import rmsle
from demandcast.functions.measures import clamp_non_negative
from demandcast.lineage import materialize
from demandcast.models.boosting import Booster, BoostingSettings, evaluate_candidates
from demandcast.models.demand import DemandModel, inputs
from demandcast.models.growing import binned
from demandcast.models.scaling import FeatureScaling
from demandcast.operators.forecasts import union_all
from demandcast.operators.sampling import random_fold
from demandcast.session import run_concurrently, create_local_df


class RmsleEvaluator(Evaluator, HasLabelCol, HasPredictionCol):
    """Root mean squared logarithmic error for Spark ML tuners. Both columns must be in units, not log scale."""

    def __init__(
        self, *, labelCol: str = "demand", predictionCol: str = "prediction"
    ) -> None:
        super().__init__()
        self._set(labelCol=labelCol, predictionCol=predictionCol)

    def _evaluate(self, dataset: DataFrame) -> float:
        error = dataset.select(
            rmsle(self.getPredictionCol(), self.getLabelCol())
        ).first()[0]
        return math.nan if error is None else error

    def isLargerBetter(self) -> bool:
        """Return False, because a lower error is better."""
        return False


def compare_models(models: Mapping[str, DemandModel], sales: DataFrame) -> DataFrame:
    """Return each ``candidate``'s non-negative ``forecast`` and ``rmsle`` on held-out sales with feature columns.

    ``is_best`` flags the model with the lowest error, with ties broken by name.
    """
    evaluator = RmsleEvaluator(labelCol="actual", predictionCol="forecast")

    def evaluate_model(name: str) -> tuple[float, str, DataFrame]:
        scored = (
            models[name]
            .forecast(sales.withColumnRenamed("demand", "actual"))
            .withColumn("candidate", F.lit(name))
        )
        forecasts = materialize(
            scored.select(
                "candidate",
                "row_id",
                "actual",
                clamp_non_negative("demand").alias("forecast"),
            )
        )
        return evaluator.evaluate(forecasts), name, forecasts

    results = run_concurrently(
        sales.sparkSession, [partial(evaluate_model, name) for name in sorted(models)]
    )
    _, best_name, _ = min(results)
    comparison = union_all(
        df.withColumn("rmsle", F.lit(error)) for error, _, df in results
    )
    return comparison.withColumn("is_best", F.col("candidate") == best_name)


def cross_validate(
    examples: DataFrame, scaling: FeatureScaling, settings: BoostingSettings, folds: int
) -> DataFrame:
    """Run k-fold cross-validation and return each fold's train and test error after every boosting round."""
    [boosters] = _fit_folds(examples, scaling, [settings], folds)
    rows = [
        (
            fold,
            metrics.round_no,
            booster.train_rows,
            booster.valid_rows,
            metrics.train,
            metrics.valid,
        )
        for fold, booster in enumerate(boosters, start=1)
        for metrics in booster.curve
    ]
    schema = "fold int, round_no int, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double"
    return create_local_df(examples.sparkSession, rows, schema)


def grid_search(
    examples: DataFrame,
    scaling: FeatureScaling,
    settings: BoostingSettings,
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
    folds: int,
) -> DataFrame:
    """Cross-validate every depth and minimum leaf size on the same folds. Ties go to the smaller values."""
    grid = list(product(sorted(depths), sorted(leaf_sizes)))
    candidates = [
        replace(settings, max_depth=depth, min_leaf_rows=leaf_size)
        for depth, leaf_size in grid
    ]
    fold_errors = [
        [
            booster.curve[-1].valid
            for booster in boosters
            if booster.curve and booster.valid_rows
        ]
        for boosters in _fit_folds(examples, scaling, candidates, folds)
    ]
    results = [
        (*params, errors, fmean(errors))
        for params, errors in zip(grid, fold_errors, strict=True)
        if errors
    ]
    best = min(results, key=lambda row: row[-1], default=None)
    schema = "max_depth int, min_leaf_rows int, fold_rmsle array<double>, mean_rmsle double, is_best boolean"
    return create_local_df(
        examples.sparkSession, [(*row, row is best) for row in results], schema
    )


def _fit_folds(
    examples: DataFrame,
    scaling: FeatureScaling,
    candidates: Sequence[BoostingSettings],
    folds: int,
) -> list[list[Booster]]:
    """Fit and evaluate each candidate once per held-out fold. Each fold is binned once for all candidates."""
    fold_col = random_fold(folds, candidates[0].seed)

    def fit_fold(held_out: int) -> list[Booster]:
        with binned(
            examples, inputs(scaling), fold_col == held_out, candidates[0].max_bins
        ) as dataset:
            return evaluate_candidates(
                dataset, [replace(settings, patience=None) for settings in candidates]
            )

    by_fold = run_concurrently(
        examples.sparkSession,
        [partial(fit_fold, held_out) for held_out in range(1, folds + 1)],
    )
    return [list(boosters) for boosters in zip(*by_fold, strict=True)]
