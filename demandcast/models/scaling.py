"""Missing value imputation and feature scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.models.fitting import sql_array, sql_double
from demandcast.session import run_concurrently
from demandcast.sources.folder import Folder

# Each feature needs eight aggregation buffer fields, and whole-stage codegen only applies up to 100 fields.
_FEATURES_PER_SUMMARY = 5


@dataclass(frozen=True)
class FeatureSummary:
    """Training statistics for one feature, after mean imputation.

    The methods return SQL expressions. A feature that is constant, or has no values, has a ``deviation`` of 0.
    """

    name: str
    mean: float = 0.0
    deviation: float = 0.0
    maximum: float = 0.0

    def filled(self) -> str:
        """Return the value, or the training mean if it is null or non-finite."""
        return f"coalesce({_finite_or_null(self.name)}, {sql_double(self.mean)})"

    def standardized(self) -> str:
        """Return the z-score using the population standard deviation, or 0 for a constant feature."""
        if not self.deviation:
            return "0D"
        # Multiply by the reciprocal: Spark treats division as nullable, adding null checks to every downstream sum.
        return f"(({self.filled()} - {sql_double(self.mean)}) * {sql_double(1 / self.deviation)})"

    def scaled_by_max(self) -> str:
        """Return the value divided by the signed training maximum, or 0 if the maximum is 0."""
        return (
            f"({self.filled()} / {sql_double(self.maximum)})" if self.maximum else "0D"
        )


@dataclass(frozen=True)
class FeatureScaling:
    """Feature statistics computed on the training data and applied unchanged at scoring time."""

    row_count: int
    features: tuple[FeatureSummary, ...]

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> FeatureScaling:
        """Compute statistics for the named columns in concurrent batches, each scanning only its own columns."""
        agg_exprs = [
            f"struct(count({value}), avg({value}), var_pop({value}), min({value}), max({value}))"
            for value in map(_finite_or_null, names)
        ]
        starts = range(0, max(len(names), 1), _FEATURES_PER_SUMMARY)
        batches = [
            df.selectExpr("count(*)", *agg_exprs[start : start + _FEATURES_PER_SUMMARY])
            for start in starts
        ]
        results = run_concurrently(df.sparkSession, [batch.first for batch in batches])
        row_count = results[0][0]
        feature_stats = [stats for row in results for stats in row[1:]]
        summaries = []
        for name, (count, mean, variance, minimum, maximum) in zip(
            names, feature_stats, strict=True
        ):
            if not count:
                summaries.append(FeatureSummary(name))
            elif minimum == maximum:
                summaries.append(FeatureSummary(name, maximum, 0.0, maximum))
            else:
                # Imputed values equal the mean, so they add to the row count but not to the squared deviations.
                summaries.append(
                    FeatureSummary(
                        name, mean, math.sqrt(variance * count / row_count), maximum
                    )
                )
        return cls(row_count, tuple(summaries))

    @property
    def names(self) -> list[str]:
        """The feature column names, in order."""
        return [feature.name for feature in self.features]

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing feature values with their training means."""
        return df.withColumns(
            {feature.name: F.expr(feature.filled()) for feature in self.features}
        )

    def standardize(self, df: DataFrame) -> DataFrame:
        """Impute the features and standardize them using the training mean and standard deviation."""
        return df.withColumns(
            {feature.name: F.expr(feature.standardized()) for feature in self.features}
        )

    def scale_by_max(self, df: DataFrame) -> DataFrame:
        """Impute the features and divide them by their training maxima."""
        return df.withColumns(
            {feature.name: F.expr(feature.scaled_by_max()) for feature in self.features}
        )

    def save(self, folder: Folder) -> None:
        """Save the statistics to ``folder``."""
        folder.write_json("scaling.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> FeatureScaling:
        """Load the statistics written by :meth:`save`."""
        saved = folder.read_json("scaling.json")
        return cls(
            saved["row_count"],
            tuple(FeatureSummary(**feature) for feature in saved["features"]),
        )


def standardize_within_weeks(
    df: DataFrame, names: Sequence[str], epsilon: float | Column = 0.0, prefix: str = ""
) -> DataFrame:
    """Standardize imputed features within each week as ``(value - mean) / (stddev_pop + epsilon)``.

    A feature that is constant within a week becomes exactly 0. If ``prefix`` is set, results go into new columns.
    """
    weekly_stats = df.groupBy("week").agg(
        *(
            F.expr(
                f"IF(min({name}) < max({name}), avg({name}), min({name})) AS {name}_mean"
            )
            for name in names
        ),
        *(
            F.expr(
                f"IF(min({name}) < max({name}), stddev_pop({name}), NULL) AS {name}_deviation"
            )
            for name in names
        ),
        F.lit(epsilon).alias("epsilon"),
    )
    scaling_params = weekly_stats.selectExpr(
        "week",
        *(f"coalesce({name}_mean, 0) AS _{name}_mean" for name in names),
        *(
            f"coalesce(try_divide(1, {name}_deviation + epsilon), 0) AS _{name}_factor"
            for name in names
        ),
    )
    standardized = {
        prefix + name: F.expr(f"({name} - _{name}_mean) * _{name}_factor")
        for name in names
    }
    # Small enough to broadcast: one row per week.
    joined = df.join(F.broadcast(scaling_params), "week").withColumns(standardized)
    return joined.selectExpr(*dict.fromkeys([*df.columns, *standardized]))


def scale_by_weekly_maxima(
    df: DataFrame, names: Sequence[str], output_col: str
) -> DataFrame:
    """Add an array of the imputed features, each divided by its signed weekly maximum (0 if the maximum is 0)."""
    # Small enough to broadcast: one row per week.
    maxima = F.broadcast(
        df.groupBy("week").agg(
            F.struct(*(F.max(name).alias(name) for name in names)).alias("_max")
        )
    )
    scaled = sql_array(
        f"coalesce(try_divide({name}, _max.{name}), 0)" for name in names
    )
    return df.join(maxima, "week").selectExpr(*df.columns, f"{scaled} AS {output_col}")


def _finite_or_null(name: str) -> str:
    return f"IF(abs(double(`{name}`)) < double('inf'), double(`{name}`), NULL)"
