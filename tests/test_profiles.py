from __future__ import annotations

import numpy as np
import pytest

from demandcast.operators.profiles import (
    REACH_KEYS,
    estimate_reach,
    estimate_key_cardinalities,
)
from demandcast.plans.online import approx_cross_cardinality
from demandcast.plans.profiles import approx_product_reach
from demandcast.plans.project import Project
from tests.support import to_pandas


@pytest.fixture(scope="module")
def varied_sales(spark):
    return spark.range(120_000).selectExpr(
        "id % 700 - 5 AS depot_id",
        "id % 3 AS channel_id",
        "id % 1100 AS route_id",
        "(id % 50021) * 4294967296 AS client_id",
        "IF(id % 3 = 0, 0, id % 40) AS product_id",
    )


def assert_reach_is_close(estimates, sales):
    estimates = to_pandas(estimates).set_index("product_id").sort_index()
    sales_by_product = to_pandas(sales).groupby("product_id")
    assert estimates["row_count"].to_dict() == sales_by_product.size().to_dict()
    for metric, key in REACH_KEYS.items():
        np.testing.assert_allclose(
            estimates[metric], sales_by_product[key].nunique(), rtol=0.05
        )


def assert_cardinalities_are_close(estimates, sales, slot_count):
    estimates, sales = estimates.collect(), to_pandas(sales)
    assert len({row.key_names for row in estimates}) == 30
    for row in estimates:
        keys = row.key_names.split("+")
        assert row.key_count == len(keys)
        assert row.distinct_values == pytest.approx(
            len(sales.drop_duplicates(keys)), rel=0.05
        )
        assert row.slot_load == row.distinct_values / slot_count


def test_approximate_distinct_counts_on_high_cardinality_keys(varied_sales):
    assert_reach_is_close(estimate_reach(varied_sales), varied_sales)
    assert_cardinalities_are_close(
        estimate_key_cardinalities(varied_sales, 1024), varied_sales, 1024
    )


def test_approximate_distinct_counts_on_edge_cases(spark, awkward_data):
    sales_df = Project(spark, awkward_data).sales
    assert_reach_is_close(approx_product_reach(spark, awkward_data), sales_df)
    assert_cardinalities_are_close(
        approx_cross_cardinality(spark, awkward_data), sales_df, 2**23
    )
