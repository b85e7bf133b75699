from __future__ import annotations

import threading

import pytest
from demandcast.operators.baseline import backoff_forecast, mean_lookups
from demandcast.operators.forecasts import (
    IncompleteForecastError,
    blend,
    forecast_recursively,
    smoothed_demand,
)
from demandcast.schema import FIVE_KEYS
from demandcast.session import create_local_df
from tests.support import (
    ask,
    create_requests_df,
    collect_sorted,
    make_sale,
    create_sales_df,
)


def keys(*values):
    return dict(zip(FIVE_KEYS, values, strict=True))


def create_forecast_df(spark, predictions):
    return create_local_df(spark, predictions, "id bigint, demand double")


def test_requests_back_off_to_first_usable_mean(spark):
    history = [
        make_sale(3, 2.0),
        make_sale(4, 3.0),
        make_sale(4, None),
        make_sale(3, 10.0, **keys(1, 1, 2, 2, 2)),
        make_sale(3, 15.0, **keys(1, 2, 1, 1, 1)),
        make_sale(3, -2.0, **keys(2, 1, 1, 1, 1)),
    ]
    expected = {
        (1, 1, 1, 1, 1): (2, "five_keys"),
        (1, 1, 9, 9, 9): (5, "depot_channel"),
        (1, 9, 9, 9, 9): (8, "depot"),
        (2, 1, 1, 1, 1): (-2, "depot"),
        (9, 9, 9, 9, 9): (0, "default"),
    }
    requests_df = create_requests_df(
        spark, [ask(10, **keys(*key_values)) for key_values in expected]
    )
    forecast_df = backoff_forecast(
        requests_df, mean_lookups(create_sales_df(spark, history))
    )
    assert [
        row[1:] for row in collect_sorted(forecast_df, "id", "demand", "match_level")
    ] == list(expected.values())


def test_recursive_forecast_appends_each_prediction_to_next_week_history(spark):
    sales_df = create_sales_df(
        spark, [make_sale(8, 4.0), make_sale(9, 12.0), make_sale(10, 1.0)]
    )
    requests_df = create_requests_df(spark, [ask(11), ask(10), ask(10)])
    forecast_df = forecast_recursively(sales_df, requests_df, [11, 10], smoothed_demand)
    assert collect_sorted(
        forecast_df, "id", "lag1", "mean_of_prior_demand", "demand"
    ) == [
        (1, 9.0, 7.0, 7.5),
        (2, 12.0, 8.0, 9.0),
        (3, 12.0, 8.0, 9.0),
    ]


def test_forecasts_are_blended_by_id(spark):
    members = {
        "a": create_forecast_df(spark, [(1, 2.0), (2, 10.0)]),
        "b": create_forecast_df(spark, [(2, 20.0), (1, 4.0)]),
    }
    assert collect_sorted(blend(members)) == [(1, 2.0, 4.0, 3.0), (2, 10.0, 20.0, 15.0)]


@pytest.mark.parametrize("ids", [[1], [1, 2, 2], [1, 2, 3]])
def test_blend_rejects_missing_duplicate_or_extra_ids(spark, ids):
    valid_df, invalid_df = (
        create_forecast_df(spark, [(id_, 1.0) for id_ in forecast_ids])
        for forecast_ids in ([1, 2], ids)
    )
    with pytest.raises(IncompleteForecastError, match="faulty"):
        blend({"whole": valid_df, "faulty": invalid_df})


def test_history_scan_count_is_independent_of_forecast_horizon(spark):
    scan_counter = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_counter.add(1)
        yield from batches

    history_df = create_sales_df(
        spark, [make_sale(week, 4.0) for week in (8, 9)]
    ).coalesce(1)
    history_df = history_df.mapInArrow(count_scans, history_df.schema)
    scan_counts = []
    for weeks in range(10, 12), range(10, 15):
        scan_counter.value = 0
        forecast_df = forecast_recursively(
            history_df,
            create_requests_df(spark, map(ask, weeks)),
            weeks,
            smoothed_demand,
        )
        assert collect_sorted(forecast_df, "week", "demand") == [
            (week, 4.0) for week in weeks
        ]
        scan_counts.append(scan_counter.value)
    assert 0 < scan_counts[0] == scan_counts[1]
