from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    create_df,
    edge_case_rows,
)


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Edge cases: nulls in every field, empty and very long texts, duplicate rows and ids, conflicting column names."""
    extra_columns_ddl = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return create_df(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in edge_case_rows()],
        DOCUMENTS_SCHEMA + extra_columns_ddl,
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return create_df(spark, [], DOCUMENTS_SCHEMA)
