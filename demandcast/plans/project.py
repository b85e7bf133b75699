"""Project context: the input tables of a data folder and the output locations of its jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import replace
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.lineage import get_checkpoint_folder
from demandcast.operators.cleaning import filter_weeks
from demandcast.operators.forecasts import as_requests
from demandcast.operators.panel import LagOptions
from demandcast.schema import Calendar
from demandcast.sources.folder import Folder
from demandcast.sources.inputs import get_input_location, read_input

WORK_DIR_SETTING = "spark.demandcast.workDir"

# Spark config key for each Calendar field.
CALENDAR_SETTINGS = {
    "last_week": "spark.demandcast.lastWeek",
    "training_span": "spark.demandcast.trainingSpan",
    "horizon": "spark.demandcast.horizon",
}

# Current format version of each artifact type. Unlisted types default to 1.
# When a type's schema or semantics change, bump its version and those of its downstream artifacts.
FORMAT_VERSIONS = {
    "candidate_trees": 2,
    "cluster_trees": 2,
    "clustered_forecast": 2,
    "online": 2,
    "online_caught_up": 2,
    "online_forecast": 2,
    "stream_online_learning": 2,
    "stream_online_scoring": 2,
    "stream_weekly_pair_demand": 2,
    "trees": 2,
    "weekly_trees": 2,
}


def versioned_folder_name(artifact_type: str, *key_parts: object) -> str:
    """Return a folder name containing a hash of ``key_parts`` and the artifact type's format version."""
    cache_key = repr((FORMAT_VERSIONS.get(artifact_type, 1), key_parts))
    return f"{artifact_type}-{hashlib.sha256(cache_key.encode()).hexdigest()[:12]}"


class Project:
    """The input tables in ``data_dir``, with their calendar, lag options and output paths in the work folder.

    The work folder is set by ``spark.demandcast.workDir`` and defaults to ``demandcast`` in ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, lags: LagOptions = LagOptions()
    ) -> None:
        self.spark = spark
        self.lags = lags
        self.data = Folder(spark, str(data_dir).rstrip("/"))
        overrides = {
            field: spark.conf.get(conf_key, None)
            for field, conf_key in CALENDAR_SETTINGS.items()
        }
        self.calendar = Calendar(
            **{field: int(value) for field, value in overrides.items() if value}
        )
        self._signature = cache(
            lambda table: get_input_location(self.data, table).signature()
        )

    @cached_property
    def home(self) -> Folder:
        """The root folder of all job outputs for this data folder."""
        work_dir = self.spark.conf.get(WORK_DIR_SETTING, None)
        work_folder = (
            Folder(self.spark, work_dir)
            if work_dir
            else get_checkpoint_folder(self.spark) / "demandcast"
        )
        return (
            work_folder
            / f"data-{hashlib.sha256(self.data.path.encode()).hexdigest()[:8]}"
        )

    def output(self, name: str) -> Folder:
        """Return the fixed location of an output, which is overwritten on each run of its job."""
        return self.home / "output" / name

    def stored(self, name: str, inputs: Sequence[str], *options: object) -> Folder:
        """Return the cache location of a table or model, keyed by its input table signatures and options."""
        return (
            self.home
            / "stored"
            / versioned_folder_name(name, *map(self._signature, inputs), *options)
        )

    def growing(self, name: str, *options: object) -> Folder:
        """Return the location of an incremental table, which is updated in place when its inputs change."""
        return self.stored(name, (), *options)

    @cached_property
    def sales(self) -> DataFrame:
        """The sales history."""
        return read_input(self.data, "sales_history")

    @cached_property
    def requests(self) -> DataFrame:
        """The forecast requests for all weeks."""
        return read_input(self.data, "forecast_requests")

    @property
    def due_requests(self) -> DataFrame:
        """The requests for the calendar's forecast weeks."""
        return filter_weeks(self.requests, self.calendar.forecast_weeks)

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.data, name)


class BacktestProject(Project):
    """A view of the project as of one forecast horizon earlier, with a separate output root.

    Sales after the cutoff are held out, and their keys are used as the forecast requests.
    """

    def __init__(self, project: Project) -> None:
        super().__init__(project.spark, project.data.path, project.lags)
        self.calendar = replace(
            project.calendar,
            last_week=project.calendar.last_week - project.calendar.horizon,
        )
        self.home = project.home / f"as_of_week_{self.calendar.last_week}"
        self.sales = project.sales.filter(F.col("week") <= self.calendar.last_week)
        self.outcomes = as_requests(
            filter_weeks(project.sales, self.calendar.forecast_weeks)
        )
        self.requests = self.outcomes.drop("actual")
