"""Training and scoring of gradient-boosted demand models, either global or per cluster."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.measures import is_finite, log_demand, restore_demand
from demandcast.models.boosting import (
    Booster,
    BoostingSettings,
    ErrorScale,
    fit_booster,
)
from demandcast.models.fitting import sql_array
from demandcast.models.growing import BinnedDataset, binned
from demandcast.models.scaling import FeatureScaling, scale_by_weekly_maxima
from demandcast.operators.sampling import random_holdout_condition, sample_exactly
from demandcast.schema import FEATURES
from demandcast.session import run_concurrently
from demandcast.sources.folder import Folder


@dataclass(frozen=True)
class ModelSpec:
    """Training configuration: features, label transform, sampling and validation split.

    Boosting rounds are evaluated by RMSE on the label scale. With ``stop_by_rmsle`` they are evaluated by the RMSLE
    of the forecasts instead, which makes models with different label scales comparable.
    """

    features: tuple[str, ...] = FEATURES
    log_label: bool = True
    scale_by_max: bool = False
    sample_share: float = 1.0
    valid_share: float = 0.2
    stop_by_rmsle: bool = False
    boosting: BoostingSettings = BoostingSettings()

    @property
    def error(self) -> ErrorScale:
        """The error metric options. For RMSLE, negative forecasts are clipped to 0."""
        return ErrorScale(
            clamped=self.stop_by_rmsle,
            logarithms=self.stop_by_rmsle and not self.log_label,
        )

    def examples(self, train_df: DataFrame) -> DataFrame:
        """Return the usable training rows, optionally sampled, with a ``label`` and an ``is_valid`` holdout flag."""
        label = log_demand() if self.log_label else F.col("demand")
        df = train_df.withColumn("label", label).filter(
            is_finite(log_demand() if self.stop_by_rmsle else label)
        )
        if self.sample_share < 1:
            df = sample_exactly(df, self.sample_share, self.boosting.seed)
        return df.withColumn(
            "is_valid", random_holdout_condition(self.valid_share, self.boosting.seed)
        )


def inputs(scaling: FeatureScaling, scale_by_max: bool = False) -> Column:
    """Build the feature array, imputed and optionally scaled using the training statistics."""
    return F.expr(
        sql_array(
            stats.scaled_by_max() if scale_by_max else stats.filled()
            for stats in scaling.features
        )
    )


def with_feature_vector(
    df: DataFrame, scaling: FeatureScaling, scale_by_max: bool = False
) -> DataFrame:
    """Add the :func:`inputs` as the vector column ``features``, for Spark ML's estimators and tuners."""
    return df.withColumn("features", array_to_vector(inputs(scaling, scale_by_max)))


@dataclass(frozen=True)
class DemandModel:
    """A fitted booster together with its feature preprocessing and label transform."""

    scaling: FeatureScaling
    booster: Booster
    log_label: bool = True
    scale_by_max: bool = False

    @classmethod
    def fit(
        cls, examples: DataFrame, scaling: FeatureScaling, spec: ModelSpec
    ) -> DemandModel:
        """Fit a model to rows from :meth:`ModelSpec.examples`. ``scaling`` summarizes ``spec.features``."""
        with _bin_examples(examples, scaling, spec) as dataset:
            return cls.fit_binned(dataset, scaling, spec)

    @classmethod
    def fit_binned(
        cls, dataset: BinnedDataset, scaling: FeatureScaling, spec: ModelSpec
    ) -> DemandModel:
        """Like :meth:`fit`, but for a dataset that is already binned."""
        return cls(
            scaling,
            fit_booster(dataset, spec.boosting, spec.error),
            spec.log_label,
            spec.scale_by_max,
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column on the label scale."""
        return df.withColumn(
            output_col, self.booster.prediction(inputs(self.scaling, self.scale_by_max))
        )

    def forecast(self, df: DataFrame) -> DataFrame:
        """Add a ``demand`` column with the prediction in original units."""
        return _prediction_to_demand(self.predict(df), self.log_label)

    def forecast_by_weekly_maxima(self, df: DataFrame) -> DataFrame:
        """Add ``scaled_features``, each divided by its weekly maximum, and the ``demand`` predicted from them.

        This is useful when the level of an entire week has shifted. ``df`` is scanned twice.
        """
        if not self.scale_by_max:
            raise ValueError(
                "Only a model fitted with scale_by_max can score features that are scaled by maxima."
            )
        scaled = scale_by_weekly_maxima(
            self.scaling.fill(df), self.scaling.names, "scaled_features"
        )
        predictions = scaled.withColumn(
            "prediction", self.booster.prediction(F.col("scaled_features"))
        )
        return _prediction_to_demand(predictions, self.log_label)

    def save(self, folder: Folder) -> None:
        """Save the model to ``folder``."""
        self.scaling.save(folder)
        self.booster.save(folder)
        folder.write_json(
            "model.json",
            {"log_label": self.log_label, "scale_by_max": self.scale_by_max},
        )

    @classmethod
    def load(cls, folder: Folder) -> DemandModel:
        """Load a model written by :meth:`save`."""
        return cls(
            FeatureScaling.load(folder),
            Booster.load(folder),
            **folder.read_json("model.json"),
        )


def load_or_fit_segments(
    segments: Mapping[str, DataFrame],
    scaling: FeatureScaling,
    spec: ModelSpec,
    folder: Folder,
) -> dict[str, DemandModel]:
    """Load or fit one model per segment, saving each under its segment name as soon as it is fitted.

    Each fit is distributed across the Spark cluster, so skewed segment sizes are not a problem.
    """
    steps = [
        partial(
            (folder / name).load_or_fit,
            DemandModel.load,
            partial(DemandModel.fit, df, scaling, spec),
        )
        for name, df in segments.items()
    ]
    return dict(zip(segments, run_concurrently(folder.spark, steps), strict=True))


def load_or_fit_variants(
    train_df: DataFrame, scaling: FeatureScaling, folders: Mapping[ModelSpec, Folder]
) -> dict[ModelSpec, DemandModel]:
    """Load or fit one model per spec on ``train_df``, saving each to its folder as soon as it is fitted.

    Specs that differ only in boosting settings other than ``max_bins`` and ``seed`` share one binned dataset.
    """
    spark = train_df.sparkSession
    spec_groups = defaultdict(list)
    for spec in folders:
        binning = BoostingSettings(
            max_bins=spec.boosting.max_bins, seed=spec.boosting.seed
        )
        spec_groups[replace(spec, boosting=binning)].append(spec)

    def load_or_fit(
        spec: ModelSpec, data: BinnedDataset | None
    ) -> tuple[ModelSpec, DemandModel]:
        return spec, folders[spec].load_or_fit(
            DemandModel.load, partial(DemandModel.fit_binned, data, scaling, spec)
        )

    def load_or_fit_group(base_spec: ModelSpec) -> list[tuple[ModelSpec, DemandModel]]:
        all_saved = all(folders[spec].is_complete() for spec in spec_groups[base_spec])
        with (
            nullcontext()
            if all_saved
            else _bin_examples(base_spec.examples(train_df), scaling, base_spec)
        ) as data:
            return run_concurrently(
                spark,
                [partial(load_or_fit, spec, data) for spec in spec_groups[base_spec]],
            )

    results = run_concurrently(
        spark, [partial(load_or_fit_group, base_spec) for base_spec in spec_groups]
    )
    return {spec: model for group in results for spec, model in group}


@dataclass(frozen=True)
class ClusterModels:
    """One demand model for each cluster, in cluster order."""

    models: tuple[DemandModel, ...]

    @classmethod
    def load_or_fit(
        cls,
        examples: DataFrame,
        cluster_count: int,
        scaling: FeatureScaling,
        spec: ModelSpec,
        folder: Folder,
    ) -> ClusterModels:
        """Load or fit each cluster's model. Clusters too small to fit and validate fall back to a global model."""
        if "cluster" not in examples.columns:
            raise ValueError(
                "The training table has no 'cluster' column; label it with Clusters.label first."
            )
        can_split = F.count_if(~F.col("is_valid")) >= 2 * spec.boosting.min_leaf_rows
        viability = examples.groupBy("cluster").agg(
            (can_split & F.bool_or("is_valid")).alias("is_viable")
        )
        viable = {row.cluster for row in viability.filter("is_viable").collect()}
        names, segments = [], {}
        for cluster in range(cluster_count):
            names.append(f"cluster_{cluster}" if cluster in viable else "all_clusters")
            segments[names[-1]] = (
                examples.filter(F.col("cluster") == cluster)
                if cluster in viable
                else examples
            )
        fitted = load_or_fit_segments(segments, scaling, spec, folder)
        return cls(tuple(fitted[name] for name in names))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column in a single pass, using the model for each row's ``cluster``."""
        prediction = F.lit(None)
        for cluster, model in enumerate(self.models):
            # Spark evaluates every model's UDF on every row, so null out the features of rows in other clusters.
            in_cluster = F.col("cluster") == cluster
            features = F.when(in_cluster, inputs(model.scaling, model.scale_by_max))
            prediction = F.when(
                in_cluster, model.booster.prediction(features)
            ).otherwise(prediction)
        return df.withColumn("prediction", prediction)

    def forecast(self, df: DataFrame) -> DataFrame:
        """Add a ``demand`` column with the prediction in original units."""
        return _prediction_to_demand(self.predict(df), self.models[0].log_label)


def _bin_examples(
    examples: DataFrame, scaling: FeatureScaling, spec: ModelSpec
) -> AbstractContextManager[BinnedDataset]:
    return binned(
        examples,
        inputs(scaling, spec.scale_by_max),
        F.col("is_valid"),
        spec.boosting.max_bins,
    )


def _prediction_to_demand(predictions: DataFrame, log_label: bool) -> DataFrame:
    demand = restore_demand("prediction") if log_label else F.col("prediction")
    return predictions.withColumn("demand", demand).drop("prediction")
