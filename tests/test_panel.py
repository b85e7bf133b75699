from __future__ import annotations

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from demandcast.operators import panel
from demandcast.operators.features import requests_with_lags, sales_with_lags
from demandcast.operators.panel import (
    COPIES,
    LagOptions,
    approximate_medians,
    lag_features,
    aggregate_weekly_cells,
)
from demandcast.operators.skew import HotKeys
from demandcast.plans.features import approx_weekly_median
from demandcast.plans.project import Project
from demandcast.schema import CELL_KEYS, PAIR_KEYS, REQUESTS_SCHEMA
from demandcast.session import create_local_df
from tests.support import (
    to_pandas,
    ask,
    physical_plan,
    create_requests_df,
    collect_sorted,
    make_sale,
    create_sales_df,
    create_session_with_settings,
    measure_shuffle_bytes,
)

DEMANDS = {3: [10.0], 5: [1.0, 2.0, 9.0, None], 6: [4.0, 6.0], 7: [7.0, 8.0]}
SALES = [
    make_sale(week, demand) for week, demands in DEMANDS.items() for demand in demands
]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (LagOptions(), (5, 2, 0, 10, 17, 32, 5.3333, 2)),
        (LagOptions(first_lag=2), (2, 0, 10, 12, 22, 5.5, 2)),
        (
            LagOptions(log_scale=True),
            (1.7777, 1.3648, 0, 2.3979, 5.5404, 10.0476, 1.6746, 2),
        ),
    ],
)
def test_lags_are_offset_by_week_not_row(spark, options, expected):
    sales_df = create_sales_df(spark, [*SALES, make_sale(7, 50.0, client_id=2)])
    existing_client_row, new_client_row = collect_sorted(
        lag_features(sales_df, options).where("week = 7")
    )
    assert existing_client_row[3:] == pytest.approx(expected, abs=1e-4)
    assert new_client_row[3:] == (*[0] * (len(expected) - 1), 1)


def test_request_features_do_not_leak_current_or_future_demand(spark):
    requests_df = create_requests_df(spark, [ask(6), ask(6), ask(6, client_id=2)])
    prior_sales_df = create_sales_df(spark, [row for row in SALES if row["week"] < 6])
    full_history_features = collect_sorted(
        requests_with_lags(create_sales_df(spark, SALES), requests_df)
    )
    assert full_history_features == collect_sorted(
        requests_with_lags(prior_sales_df, requests_df)
    )
    assert [row[-1] for row in full_history_features] == [2, 2, 1]


def test_small_request_set_uses_semi_join_and_yields_same_features(spark, tiny_data):
    project = Project(spark, tiny_data)
    reference_df = requests_with_lags(project.sales, project.requests).where(
        "lag1 > 5 AND product_client_pairs_freq = 1"
    )
    expected = collect_sorted(reference_df)[:5]
    subset_df = requests_with_lags(
        project.sales,
        create_local_df(
            spark, [row[: len(REQUESTS_SCHEMA)] for row in expected], REQUESTS_SCHEMA
        ),
    )
    assert "LeftSemi" in physical_plan(subset_df)
    assert collect_sorted(subset_df) == expected


def test_lag_options_reject_out_of_range_first_lag():
    with pytest.raises(ValueError, match="first_lag"):
        LagOptions(first_lag=0)


@pytest.fixture(scope="module")
def crowded_weeks():
    rng = random.Random(1)
    return {
        1: [rng.gauss(0, 50) for _ in range(4001)],
        2: [rng.random() for _ in range(2000)]
        + [100 + rng.random() for _ in range(2000)],
        3: [float(rng.randint(0, 3)) for _ in range(3000)] + [None] * 500,
        4: [None] * 300,
        5: [-2.0, 7.0],
    }


@pytest.mark.parametrize("counted", [False, True])
def test_hot_pair_median_is_exact_across_range_partitions(
    spark, crowded_weeks, counted
):
    session = create_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    sales_df = create_sales_df(
        session,
        [
            make_sale(week, value)
            for week, values in crowded_weeks.items()
            for value in values
        ],
    )
    hot_pairs = HotKeys.find(sales_df, PAIR_KEYS)
    assert hot_pairs
    if counted:
        sales_df = (
            sales_df.groupBy(*CELL_KEYS, "demand")
            .count()
            .withColumnRenamed("count", COPIES)
        )
    weekly_df = aggregate_weekly_cells(sales_df, hot_pairs)
    actual = collect_sorted(
        weekly_df, "week", "row_count", "demand_count", "demand_sum", "median_demand"
    )
    for (week, values), row in zip(crowded_weeks.items(), actual, strict=True):
        non_null = [value for value in values if value is not None]
        assert row == (
            week,
            len(values),
            len(non_null),
            pytest.approx(sum(non_null)),
            median(non_null) if non_null else None,
        )


def test_approximate_median_is_within_rank_tolerance(spark, crowded_weeks):
    rows = [
        make_sale(week, value)
        for week, values in crowded_weeks.items()
        for value in values
    ]
    estimates_df = approximate_medians(create_sales_df(spark, rows).repartition(5))
    actual = collect_sorted(estimates_df, "week", "demand_count", "median_demand")
    assert [week for week, *_ in actual] == [1, 2, 3, 5]
    for week, count, estimate in actual:
        non_null = [value for value in crowded_weeks[week] if value is not None]
        assert count == len(non_null)
        assert (
            max(
                sum(v < estimate for v in non_null), sum(v > estimate for v in non_null)
            )
            <= 0.51 * count
        )


def test_approximate_median_is_within_rank_tolerance_on_edge_cases(spark, awkward_data):
    estimates_pdf = (
        to_pandas(approx_weekly_median(spark, awkward_data))
        .set_index(list(CELL_KEYS))
        .sort_index()
    )
    grouped_demand = (
        to_pandas(Project(spark, awkward_data).sales)
        .dropna(subset="demand")
        .groupby(list(CELL_KEYS))["demand"]
    )
    assert estimates_pdf["demand_count"].to_dict() == grouped_demand.size().to_dict()
    assert (
        estimates_pdf["median_demand"]
        .between(
            grouped_demand.quantile(0.49, "lower"),
            grouped_demand.quantile(0.51, "higher"),
        )
        .all()
    )


def test_non_hot_pair_features_use_one_shuffle_and_one_sort(spark, tiny_data):
    plan = physical_plan(sales_with_lags(Project(spark, tiny_data).sales, [7, 8]))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("Sort "),
        plan.count("Join"),
    ) == (1, 1, 1, 0)
    assert "LessThanOrEqual(week,8)" in plan and "sales_amount" not in plan


@pytest.mark.parametrize("row_count", [40_000, 160_000])
def test_partition_size_stays_bounded_as_history_grows(spark, monkeypatch, row_count):
    monkeypatch.setattr(panel, "_ROWS_PER_TASK", 5000)
    sales_df = spark.range(row_count).selectExpr(
        "id % 50 AS product_id", "id AS client_id", "3 AS week", "1D AS demand"
    )
    weekly_df = aggregate_weekly_cells(sales_df).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = to_pandas(weekly_df)["task"].value_counts()
    assert partition_sizes.sum() == row_count and partition_sizes.max() < 6000


@pytest.fixture(scope="module")
def gappy_sales(spark):
    """Return sales with long and short product-client histories, missing weeks and nulls in every sales column.

    Arrow batches are kept small so that a pair's rows span batch boundaries.
    """

    def random_nullable_expr(salt, cardinality):
        return f"nullif(pmod(xxhash64(id, '{salt}'), {cardinality}), 0)"

    columns = (
        f"{random_nullable_expr('client', 'IF(id < 600, 5, 150)')} AS client_id",
        f"{random_nullable_expr('product', 3)} AS product_id",
        f"int({random_nullable_expr('week', 12)}) AS week",
        f"{random_nullable_expr('demand', 30)} / 7 - 2 AS demand",
        f"{random_nullable_expr('target', 5)} > 2 AS is_target",
    )
    session = create_session_with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 30}
    )
    return session.range(1500).selectExpr("id", *columns)


def window_lag_features(df, options):
    return panel._with_window_lags(
        panel._non_hot_partial_aggregates(df, HotKeys(PAIR_KEYS, {})), options
    ).where("is_target")


@pytest.mark.parametrize(
    "options",
    [LagOptions(), LagOptions(first_lag=3), LagOptions(first_lag=2, log_scale=True)],
)
def test_single_pass_lags_match_window_functions(gappy_sales, options):
    for sales_df in gappy_sales, gappy_sales.withColumn(COPIES, F.expr("1 + id % 3")):
        single_pass_df = panel.with_lag_features(sales_df, options, counted=True)
        assert "Window" not in physical_plan(single_pass_df)
        assert collect_sorted(single_pass_df) == collect_sorted(
            window_lag_features(sales_df, options), *single_pass_df.columns
        )


def test_pair_exceeding_task_row_limit_is_hot_regardless_of_partition_count(
    spark, monkeypatch
):
    monkeypatch.setattr(panel, "_ROWS_PER_TASK", 4000)
    sales_df = spark.range(400_000).selectExpr(
        "1 AS product_id", "IF(id < 10000, 0, id) AS client_id"
    )
    assert not HotKeys.find(sales_df, PAIR_KEYS)
    assert sales_df.where(panel.find_hot_pairs(sales_df).matches).count() == 10_000


@pytest.mark.parametrize(
    "options", [LagOptions(), LagOptions(first_lag=2, log_scale=True)]
)
def test_weekly_lags_match_window_functions_with_one_sort_and_no_aggregate(
    gappy_sales, options
):
    single_pass_df = lag_features(gappy_sales, options)
    plan = physical_plan(single_pass_df)
    assert "Aggregate" not in plan and plan.count("Sort ") == 1
    expected_df = panel._with_window_lags(
        aggregate_weekly_cells(gappy_sales), options
    ).select(*single_pass_df.columns)
    assert collect_sorted(single_pass_df) == collect_sorted(expected_df)
    assert collect_sorted(
        lag_features(gappy_sales, options, wanted="week > 6")
    ) == collect_sorted(expected_df.where("week > 6"))


def test_non_target_rows_are_shuffled_without_extra_columns(spark):
    columns = (
        "id % 50 AS client_id",
        "1 AS product_id",
        "IF(id < 100, 9, 8) AS week",
        "id < 100 AS is_target",
    )
    narrow_df = spark.range(20_000).selectExpr(*columns, "1D AS demand")
    wide_df = spark.range(20_000).selectExpr(
        *columns, "1D AS demand", "sha2(string(id), 512) AS note"
    )
    lagged_dfs = [
        panel.with_lag_features(df, LagOptions(log_scale=True), HotKeys(PAIR_KEYS, {}))
        for df in (narrow_df, wide_df)
    ]
    assert (
        measure_shuffle_bytes(spark, lagged_dfs[1].collect)
        < measure_shuffle_bytes(spark, lagged_dfs[0].collect) + 200_000
    )
    assert collect_sorted(lagged_dfs[1], "note") == collect_sorted(
        wide_df.where("is_target"), "note"
    )


def test_leading_sort_key_collision_does_not_mix_lags_across_pairs(spark):
    demand_by_client = {1: 2.0, 2**32 + 1: 5.0}
    history = [
        make_sale(week, demand, client_id=client_id)
        for week in (3, 4)
        for client_id, demand in demand_by_client.items()
    ]
    assert (
        dict(
            collect_sorted(
                lag_features(create_sales_df(spark, history), wanted="week = 4"),
                "client_id",
                "lag1",
            )
        )
        == demand_by_client
    )
