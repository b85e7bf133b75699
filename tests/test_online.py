from __future__ import annotations

import hashlib
import math
import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandcast.functions.hashing import CROSS_SIZES, SlotHashing, choices
from demandcast.plans import online
from demandcast.schema import FIVE_KEYS
from tests.support import (
    to_pandas,
    ask,
    with_sequential_ids,
    physical_plan,
    root_mean_square,
    collect_sorted,
    make_sale,
    write_data,
)


class ReferenceLearner:
    """Row-by-row FTRL-Proximal as published, with the default learning rate, smoothing and L2 penalty."""

    def __init__(self, l1=0.0):
        self.l1 = l1
        self.state = defaultdict(lambda: (0.0, 0.0))

    def weight(self, slot):
        z, n = self.state[slot]
        return -math.copysign(max(abs(z) - self.l1, 0), z) / (51 + 50 * n**0.5)

    def learn(self, examples_pdf):
        for slots, label in zip(examples_pdf["slots"], examples_pdf["label"]):
            weights = {slot: self.weight(slot) for slot in slots}
            error = sum(map(weights.get, slots)) - label
            for slot, count in Counter(slots).items():
                z, n = self.state[slot]
                updated_n = n + count * error**2
                self.state[slot] = (
                    z + count * error - 50 * (updated_n**0.5 - n**0.5) * weights[slot],
                    updated_n,
                )


def hashed_examples(learner, sales_df):
    return to_pandas(
        learner.hashing.with_slots(learner.examples(sales_df))
    ).sort_values("row_id")


def test_feature_crosses_are_in_lexicographic_order():
    crosses = ["".join(combination) for combination in choices("12345", CROSS_SIZES)]
    assert (len(crosses), crosses[:5], crosses[-1]) == (
        25,
        ["12", "123", "1234", "1235", "124"],
        "45",
    )


def test_slots_depend_only_on_own_keys_and_have_expected_collision_rate(
    spark, small_data
):
    hashed_pdf = to_pandas(online.hashed_key_crosses(spark, small_data))
    slots = np.stack(hashed_pdf["slots"])
    assert (
        slots.shape[1] == 31
        and slots.min() == 0
        and slots.max() < 2**23
        and not slots[:, 0].any()
    )
    for feature_index, keys in enumerate(
        [*zip(FIVE_KEYS), *choices(FIVE_KEYS, CROSS_SIZES)], start=1
    ):
        distinct_pdf = (
            hashed_pdf[list(keys)]
            .assign(slot=slots[:, feature_index])
            .drop_duplicates()
        )
        assert not distinct_pdf.duplicated(list(keys)).any()
        assert distinct_pdf["slot"].nunique() >= 0.99 * 2**23 * -math.expm1(
            -len(distinct_pdf) / 2**23
        )


def sequential_holdout_error(examples_pdf, epochs):
    reference_learner = ReferenceLearner()
    holdout_pdf = examples_pdf.query("not is_learned")
    for _ in range(epochs):
        reference_learner.learn(examples_pdf.query("is_learned"))
    predictions = np.array(
        [sum(map(reference_learner.weight, slots)) for slots in holdout_pdf["slots"]]
    )
    return root_mean_square(predictions.clip(min=0) - holdout_pdf["label"])


def test_caught_up_forecast_trains_on_holdout_week(fresh_spark, tmp_path):
    history = with_sequential_ids(
        [make_sale(8, 2.0)] * 300 + [make_sale(9, 50.0)] * 300, "row_id"
    )
    data_dir = write_data(
        tmp_path / "data",
        {
            "sales_history": history,
            "forecast_requests": with_sequential_ids([ask(10)], "id"),
        },
    )
    assert online.online_forecast(
        fresh_spark, data_dir
    ).first().demand == pytest.approx(2, abs=0.1)
    assert online.online_caught_up_forecast(fresh_spark, data_dir).first().demand > 35


def generate_sales(spark, row_count):
    key_exprs = (
        f"pmod(xxhash64(id, '{key}'), {cardinality}) AS {key}"
        for key, cardinality in zip(FIVE_KEYS, (20, 3, 50, 999, 99))
    )
    return spark.range(row_count).selectExpr(
        "id AS row_id", "3 AS week", *key_exprs, "double(id % 11) AS demand"
    )


@pytest.mark.parametrize(
    "hashing",
    [SlotHashing(algorithm="md5"), SlotHashing(31, crosses=False, algorithm="md5")],
)
def test_md5_slots_match_sql_without_base_conversion(spark, hashing):
    sales_df = generate_sales(spark, 300).withColumn(
        "route_id", F.expr("nullif(route_id % 4, 0) - 2")
    )
    hashed_df = hashing.with_slots(sales_df)
    assert "conv(" not in physical_plan(hashed_df)
    key_slots_df = sales_df.withColumns(
        dict(zip(FIVE_KEYS, hashing.key_slots(), strict=True))
    )
    slots_sql = ", ".join(
        ["0", *FIVE_KEYS, *map(hashing._slot, hashing._crossed(FIVE_KEYS))]
    )
    assert collect_sorted(hashed_df, "row_id", "slots") == collect_sorted(
        key_slots_df.selectExpr("row_id", f"array({slots_sql})")
    )


@pytest.mark.parametrize(
    "hashing",
    [
        SlotHashing(),
        SlotHashing(31),
        SlotHashing(crosses=False),
        SlotHashing(algorithm="md5"),
    ],
)
def test_map_slotted_matches_sql_without_sending_slot_arrays_to_tasks(spark, hashing):
    sales_df = generate_sales(spark, 300).withColumn(
        "route_id", F.expr("nullif(route_id % 4, 0) - 2")
    )
    hashed_df = hashing.map_slotted(
        sales_df, ["row_id"], lambda batches: batches, "row_id bigint, slots array<int>"
    )
    assert "array(" not in physical_plan(hashed_df)
    assert collect_sorted(hashed_df) == collect_sorted(
        hashing.with_slots(sales_df), "row_id", "slots"
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
