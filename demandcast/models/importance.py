"""Permutation feature importance for fitted models (Breiman, Machine Learning 2001)."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.models.demand import DemandModel, inputs
from demandcast.operators.ordering import add_row_numbers
from demandcast.session import run_concurrently, repartition_if_large, create_local_df

_REPORT_SCHEMA = (
    "feature string, valid_rows bigint, base_rmsle double, shuffled_rmsle double, importance double, "
    "importance_rank int"
)


def permutation_importance(
    model: DemandModel, examples: DataFrame, seed: int = 0
) -> DataFrame:
    """Rank features by how much the error increases when each one is permuted across all ``examples``.

    Rows are numbered in two random orders and joined on row number. One pass then scores every row unchanged, and
    once per feature with that value taken from its paired row. Ties are broken alphabetically. Empty input
    produces an empty report.
    """
    spark = examples.sparkSession
    names = model.scaling.names

    def permute_rows(salt: int) -> DataFrame:
        hashed = examples.select(
            F.xxhash64(F.lit(seed), F.lit(salt), "row_id").alias("draw"),
            "label",
            *names,
        )
        return add_row_numbers(hashed, ["draw"])

    original, permuted = run_concurrently(
        spark, [partial(permute_rows, salt) for salt in (1, 2)]
    )
    features = inputs(model.scaling, model.scale_by_max)
    permuted = repartition_if_large(
        permuted.select("row_no", features.alias("donor")), ["row_no"], original.count()
    )
    # Force a sort-merge join: the planner sizes an array as a single value and would broadcast far too much data.
    paired = original.select("row_no", "label", features.alias("own")).join(
        permuted.hint("merge"), "row_no"
    )
    predictions = model.booster.swapped_predictions(F.col("own"), F.col("donor"))
    variants = paired.select(
        "label", F.posexplode_outer(predictions).alias("shuffled", "prediction")
    )
    # Decimal sums are exact, so a feature that changes no prediction has an importance of exactly 0.
    squared_error_sum = F.expr(
        "sum(CAST(pow(prediction - label, 2) AS decimal(38, 15)))"
    )
    totals = variants.groupBy("shuffled").agg(F.count("*"), squared_error_sum).collect()

    errors = {
        ["", *names][index]: math.sqrt(total / count) for index, count, total in totals
    }
    baseline = errors.pop("", None)
    ranked = enumerate(sorted(errors, key=lambda name: (-errors[name], name)), start=1)
    report = [
        (name, totals[0][1], baseline, errors[name], errors[name] - baseline, rank)
        for rank, name in ranked
    ]
    return create_local_df(spark, report, _REPORT_SCHEMA)
