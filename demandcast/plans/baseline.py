"""Baseline forecast jobs. They need no fitted model and serve as the benchmark for the trained models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from demandcast.lineage import materialize
from demandcast.operators.baseline import backoff_forecast, backoff_means, stack_lookups
from demandcast.operators.cleaning import filter_weeks, get_distinct_weeks
from demandcast.operators.conditional import conditional_means
from demandcast.operators.forecasts import (
    blend,
    extended_history,
    forecast_recursively,
    smoothed_demand,
)
from demandcast.plans import stored
from demandcast.plans.project import Project
from demandcast.plans.publish import publish_forecast, publish_week
from demandcast.plans.raw_files import forecast_from_files
from demandcast.session import run_concurrently
from demandcast.sources.csv_files import read_export_lines, write_sorted_csv
from demandcast.sources.folder import Folder
from demandcast.sources.inputs import get_input_location


def hierarchy_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the mean demand by all five keys, by depot and channel, and by depot."""
    return stack_lookups(stored.lookups(Project(spark, data_dir)))


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every request, in whole units, using the mean of the most specific level with matching sales."""
    project = Project(spark, data_dir)
    forecast = materialize(
        _run_backoff_forecast(project).select("id", "demand", "match_level")
    )
    publish_forecast(forecast, project.requests, project.output("baseline_forecast"))
    return forecast


def baseline_forecast_from_csv(
    spark: SparkSession,
    data_dir: str,
    history: str | None = None,
    requests: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the baseline forecast from raw sales and request files. Paths default to those of the data directory."""
    project = Project(spark, data_dir)
    return forecast_from_files(
        (
            Folder(spark, history)
            if history
            else get_input_location(project.data, "history_csv_lines")
        ),
        (
            Folder(spark, requests)
            if requests
            else get_input_location(project.data, "request_csv_lines")
        ),
        Folder(spark, output) if output else project.output("baseline_from_csv"),
    )


def export_forecast_csv(
    spark: SparkSession, data_dir: str, decimals: int = 4
) -> DataFrame:
    """Export the unrounded baseline as one CSV split into part files, then read back and return its lines."""
    project = Project(spark, data_dir)
    forecast = materialize(
        backoff_means(project.requests, stored.lookups(project)).select("id", "demand")
    )
    folder = project.output("baseline_means")
    write_sorted_csv(forecast, folder, ["id"], decimals)
    return read_export_lines(folder)


def conditional_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each request using the mean of the sales that match all of its keys, ignoring unseen key values."""
    project = Project(spark, data_dir)
    return conditional_means(project.sales, project.requests)


def extend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the unrounded baseline for the first forecast week to the sales history, treating it as observed."""
    project = Project(spark, data_dir)
    week = project.calendar.forecast_weeks[0]
    scored = materialize(
        backoff_means(filter_weeks(project.requests, [week]), stored.lookups(project))
    )
    publish_week(scored, project.output("baseline_feedback") / f"week_{week}")
    return extended_history(project.sales, scored)


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the requested weeks in order with a fixed formula, feeding each forecast into the following weeks."""
    return _run_recursive_forecast(Project(spark, data_dir)).select(
        "id", "week", "lag1", "mean_of_prior_demand", "demand"
    )


def blend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the baseline and recursive forecasts, and average them for each request."""
    project = Project(spark, data_dir)
    folder = project.output("blended_baselines")
    forecasters = {
        "baseline": _run_backoff_forecast,
        "recursive": _run_recursive_forecast,
    }

    def write_forecast(name: str) -> DataFrame:
        return (folder / name).write(forecasters[name](project).select("id", "demand"))

    forecasts = run_concurrently(
        spark, [partial(write_forecast, name) for name in forecasters]
    )
    blended = materialize(blend(dict(zip(forecasters, forecasts, strict=True))))
    publish_forecast(blended, project.requests, folder / "forecast", decimals=4)
    return blended


def _run_backoff_forecast(project: Project) -> DataFrame:
    return backoff_forecast(project.requests, stored.lookups(project))


def _run_recursive_forecast(project: Project) -> DataFrame:
    return forecast_recursively(
        project.sales,
        project.requests,
        get_distinct_weeks(project.requests),
        smoothed_demand,
    )
