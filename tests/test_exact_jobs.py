"""Tests for jobs whose results can be expressed as a reference SQL query."""

from __future__ import annotations

import re

import pytest

from demandcast.cli import find_jobs
from demandcast.plans import sql
from tests.support import physical_plan, run_jobs_concurrently, write_data

JOBS = find_jobs()


@pytest.fixture(scope="module")
def sample_results(request, spark, tiny_data):
    def run_job(job):
        result_df = JOBS[job](spark, tiny_data)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
        )
        return result_df.toArrow()

    return run_jobs_concurrently(request, run_job)


@pytest.fixture(scope="module")
def awkward_results(request, shuffling_spark, awkward_data):
    return run_jobs_concurrently(
        request, lambda job: JOBS[job](shuffling_spark, awkward_data).toArrow()
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    empty_data = write_data(tmp_path_factory.mktemp("empty"), {})
    return run_jobs_concurrently(
        request, lambda job: JOBS[job](spark, empty_data).collect()
    )


@pytest.mark.parametrize(
    ("job", "row_count"),
    [
        ("append_history_by_week", 0),
        ("approx_cross_cardinality", 30),
        ("conditional_mean_forecast", 0),
        ("export_forecast_csv", 1),
        ("feature_correlations", 0),
        ("first_fit_rows", 0),
        ("online_holdout_by_epoch", 3),
        ("pca_by_variance", 0),
        ("recursive_forecast", 0),
        ("refresh_late_features", 0),
        ("split_random", 0),
    ],
)
def test_row_count_on_empty_tables(empty_results, job, row_count):
    assert len(empty_results[job].result()) == row_count
