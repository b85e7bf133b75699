from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from demandcast.operators.skew import BROADCAST_LIMIT_SETTING
from demandcast.plans.project import WORK_DIR_SETTING
from demandcast.session import build_session
from demandcast.sources.folder import Folder
from tests import made_up_data
from tests.support import create_session_with_settings, write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data(
        tmp_path_factory.mktemp("awkward"), made_up_data.edge_case_tables()
    )


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "store"))


@pytest.fixture
def fresh_spark(spark: SparkSession, tmp_path: Path) -> SparkSession:
    """A session with an empty work directory."""
    return create_session_with_settings(spark, {WORK_DIR_SETTING: tmp_path / "work"})


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """A session that treats every table as too large to broadcast."""
    return create_session_with_settings(
        spark, {BROADCAST_LIMIT_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
