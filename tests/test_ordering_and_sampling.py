from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from demandcast.operators.ordering import (
    get_first_rows,
    add_row_numbers,
    get_value_at_rank,
)
from demandcast.operators.sampling import (
    random_holdout_condition,
    random_fold,
    sample_exactly,
    split_exactly,
)
from demandcast.plans.project import Project
from demandcast.plans.samples import sample_history_rows, split_by_time, split_random
from demandcast.session import create_local_df
from tests.support import to_pandas, collect_sorted, create_session_with_settings


@pytest.mark.parametrize("rank", [1, 2, 700, 1003])
def test_value_at_rank_handles_duplicates_gaps_and_extremes(spark, rank):
    rng = random.Random(2)
    clustered_values = [
        rng.choice([-(10**15), 10**10]) + rng.randrange(300) for _ in range(1000)
    ]
    values = [-(2**63), 2**63 - 1, 5, *clustered_values]
    df = create_local_df(spark, zip(values), "value bigint")
    assert (
        get_value_at_rank(df, F.col("value"), lambda _: rank)
        == sorted(values)[rank - 1]
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = create_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    df = session.range(5000).selectExpr("xxhash64(id) AS value")
    assert [
        row_no for _, row_no in collect_sorted(add_row_numbers(df, ["value"]))
    ] == list(range(1, 5001))


@pytest.mark.parametrize("limit", [100, 130])
def test_first_rows_are_ordered_by_week_then_row_id(spark, limit):
    sorted_rows = sorted(
        (7 + row_id % 3, row_id * 10**9) for row_id in range(-150, 150)
    )
    df = create_local_df(spark, reversed(sorted_rows), "week int, row_id bigint")
    assert collect_sorted(get_first_rows(df, limit)) == [
        (*row, row_no) for row_no, row in enumerate(sorted_rows[:limit], start=1)
    ]


@pytest.mark.parametrize(("size", "sampled", "held_out"), [(9, 0, 2), (30, 3, 6)])
def test_sample_and_split_sizes_are_exact(spark, size, sampled, held_out):
    df = spark.range(size).toDF("row_id")
    assert sample_exactly(df, 0.1, seed=0).count() == sampled
    assert split_exactly(df, 0.2, seed=0).where("is_valid").count() == held_out


def test_sample_depends_on_seed_not_partitioning_or_order(spark):
    df = spark.range(2000).toDF("row_id")
    sampled_rows = collect_sorted(sample_exactly(df, 0.25, seed=1))
    assert sampled_rows == collect_sorted(
        sample_exactly(
            df.repartition(7).sortWithinPartitions(F.desc("row_id")), 0.25, seed=1
        )
    )
    assert sampled_rows != collect_sorted(sample_exactly(df, 0.25, seed=2))


def test_sample_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="share"):
        sample_exactly(spark.range(3).toDF("row_id"), 1.5, seed=0)


def test_split_and_folds_are_independent_of_sample_with_same_seed(spark):
    sampled_df = sample_exactly(spark.range(50_000).toDF("row_id"), 0.2, seed=0)
    assignments_pdf = to_pandas(
        sampled_df.select(
            random_holdout_condition(0.2, seed=0).alias("held"),
            random_fold(5, seed=0).alias("fold"),
        )
    )
    assert assignments_pdf["held"].mean() == pytest.approx(0.2, abs=0.02)
    fold_fractions = assignments_pdf["fold"].value_counts(normalize=True).to_dict()
    assert fold_fractions == pytest.approx(dict.fromkeys(range(1, 6), 0.2), abs=0.02)


def test_samples_and_splits_are_unbiased_across_large_groups(spark, small_data):
    sales_pdf = to_pandas(Project(spark, small_data).sales).set_index("row_id")
    sales_pdf["drawn"] = sales_pdf.index.isin(
        to_pandas(sample_history_rows(spark, small_data))["row_id"]
    )
    split_pdf = sales_pdf.join(
        to_pandas(split_random(spark, small_data)).set_index("row_id")["is_valid"],
        how="inner",
    )
    assert sales_pdf["drawn"].sum() == len(sales_pdf) // 10
    assert len(split_pdf) == sales_pdf["week"].between(7, 9).sum()
    assert split_pdf["is_valid"].sum() == math.ceil(len(split_pdf) / 5)
    for pdf, flag_col, fraction in (
        (sales_pdf, "drawn", 0.1),
        (split_pdf, "is_valid", 0.2),
    ):
        for key in ("week", "depot_id", "product_id", "client_id"):
            counts_pdf = (
                pdf.groupby(key)[flag_col].agg(["sum", "size"]).query("size >= 500")
            )
            assert (
                (counts_pdf["sum"] - fraction * counts_pdf["size"]).abs()
                <= 2 * counts_pdf["size"] ** 0.5
            ).all()


def test_holdout_week_zero_yields_empty_validation_set(spark, tiny_data):
    assert split_by_time(spark, tiny_data, holdout_week=0).where("is_valid").isEmpty()
