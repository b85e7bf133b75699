"""Tests that exported files match the DataFrames returned by each job."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from demandcast.cli import find_jobs
from demandcast.plans.project import Project
from demandcast.schema import FIVE_KEYS
from tests.support import to_pandas, read_export, collect_sorted

JOBS = find_jobs()

# Job name -> export name -> (row filter, select expressions) applied to the job's result.
EXPORTS = {
    "product_means": {"product_means": ("true", ["*"])},
    "product_reach": {"product_reach": ("true", ["*"])},
    "trailing_training_set": {
        "trailing_training/train": ("true", ["*"]),
        "trailing_training/test": ("target_week = 9", ["*"]),
    },
    "extend_history": {
        "baseline_feedback/week_10/forecast": (
            "origin = 'forecast'",
            ["origin_id AS id", "demand"],
        ),
        "baseline_feedback/week_10/history_rows": (
            "origin = 'forecast'",
            ["week", *FIVE_KEYS, "demand"],
        ),
    },
    "blend_forecasts": {"blended_baselines/forecast": ("true", ["id", "demand"])},
}


@pytest.mark.parametrize("job", EXPORTS)
def test_exports_match_result_to_four_decimals(fresh_spark, tiny_data, job):
    result_df = JOBS[job](fresh_spark, tiny_data)
    for export_name, (row_filter, columns) in EXPORTS[job].items():
        expected_pdf = to_pandas(result_df.where(row_filter).selectExpr(*columns))
        records = read_export(Project(fresh_spark, tiny_data).output(export_name).path)
        exported_pdf = pd.DataFrame(records).apply(pd.to_numeric)
        column_names = list(expected_pdf.columns)
        assert list(exported_pdf.columns) == column_names
        np.testing.assert_allclose(
            exported_pdf.sort_values(column_names),
            expected_pdf.sort_values(column_names),
            atol=5.1e-5,
        )


def test_blend_members_are_stored_separately(fresh_spark, tiny_data):
    blended_df = JOBS["blend_forecasts"](fresh_spark, tiny_data)
    for member in "baseline", "recursive":
        stored_df = (
            Project(fresh_spark, tiny_data).output(f"blended_baselines/{member}").read()
        )
        assert collect_sorted(stored_df) == collect_sorted(
            blended_df, "id", f"{member}_demand"
        )
