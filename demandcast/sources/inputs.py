"""Read the input tables of a data folder using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from demandcast.functions.measures import nan_to_null
from demandcast.schema import INPUT_TABLES
from demandcast.sources.folder import Folder


def get_input_location(data_folder: Folder, table_name: str) -> Folder:
    """Return the location of an input table: a Parquet file or folder named after the table."""
    return data_folder / f"{table_name}.parquet"


def read_input(data_folder: Folder, table_name: str) -> DataFrame:
    """Read an input table, converting NaN measures to null."""
    return replace_nan_with_null(
        get_input_location(data_folder, table_name).read(INPUT_TABLES[table_name])
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, since all operators expect missing values to be null."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: nan_to_null(name) for name in double_cols})
