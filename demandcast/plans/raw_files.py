"""Entry points that read raw CSV files from any location instead of a data folder."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandcast.lineage import materialize
from demandcast.operators.baseline import Lookups, backoff_forecast
from demandcast.operators.csv_columns import (
    HISTORY_COLUMNS,
    REQUEST_COLUMNS,
    with_header_names,
)
from demandcast.operators.quality import summarize_member_usage
from demandcast.plans.project import versioned_folder_name
from demandcast.plans.publish import publish_forecast
from demandcast.plans.stored import load_or_build_lookups
from demandcast.schema import (
    DEPOTS_SCHEMA,
    HISTORY_SCHEMA,
    PRODUCTS_SCHEMA,
    REQUESTS_SCHEMA,
)
from demandcast.session import run_concurrently
from demandcast.sources.csv_files import read_table
from demandcast.sources.folder import Folder
from demandcast.sources.inputs import get_input_location, read_input
from demandcast.sources.loading import (
    read_numbered_lines,
    load_history,
    load_history_if_changed,
    load_requests,
)

log = logging.getLogger(__name__)

# A row ID packs the file ID into the high bits and the line number into the low bits,
# allowing 68 billion lines per file.
_LINE_BITS = 36

_IMPORT_METADATA_FILE = "_imported_from.json"


def forecast_from_files(history: Folder, requests: Folder, output: Folder) -> DataFrame:
    """Load sales and request files, and write the baseline forecast, lookups and quarantined rows under ``output``.

    Sales files are parsed only if they have changed or the previous load did not complete.
    """

    def load_lookups() -> Lookups:
        signature = history.signature()
        sales_df = load_history_if_changed(
            history, signature, output / "history_files"
        ).records
        return load_or_build_lookups(
            output / versioned_folder_name("lookups", signature), sales_df
        )

    lookups, loaded_requests = run_concurrently(
        output.spark,
        [
            load_lookups,
            lambda: load_requests(
                read_numbered_lines(requests), output / "request_files"
            ),
        ],
    )
    forecast_df = materialize(
        backoff_forecast(loaded_requests.records, lookups).select(
            "id", "demand", "match_level"
        )
    )
    publish_forecast(forecast_df, loaded_requests.records, output / "forecast")
    return forecast_df


def import_files(
    history: Folder,
    requests: Folder,
    products: Folder,
    depots: Folder,
    data_folder: Folder,
    header_names: Mapping[str, str] | None = None,
    *,
    replace: bool = False,
) -> None:
    """Import sales, request, product and depot CSV files into a new data folder that all jobs can run on.

    ``header_names`` maps column names to CSV headers where they differ. The arrival order of sales is defined by
    file name, then line number. Set ``replace`` to allow overwriting a previous import.
    """
    if data_folder.child_names() and not (
        replace and (data_folder / _IMPORT_METADATA_FILE).exists()
    ):
        raise FileExistsError(
            f"{data_folder.path} is not empty; import into a new folder."
        )
    header_map = dict(header_names or {})
    products_df = _read_unique_key_table(products, PRODUCTS_SCHEMA, header_map)
    depots_df = _read_unique_key_table(depots, DEPOTS_SCHEMA, header_map)
    data_folder.write_json(
        _IMPORT_METADATA_FILE,
        [source.path for source in (history, requests, products, depots)],
    )
    loaded_sales, loaded_requests = run_concurrently(
        data_folder.spark,
        [
            lambda: load_history(
                read_numbered_lines(history),
                data_folder / "history_files",
                with_header_names(HISTORY_COLUMNS, header_map),
            ),
            lambda: load_requests(
                read_numbered_lines(requests),
                data_folder / "request_files",
                with_header_names(REQUEST_COLUMNS, header_map),
            ),
        ],
    )
    sales_df = loaded_sales.records.withColumn(
        "row_id", F.shiftleft("file_id", _LINE_BITS) + F.col("line_no")
    )
    writes = [
        partial(
            get_input_location(data_folder, "sales_history").write,
            sales_df.select(*HISTORY_SCHEMA.names),
            partition_by=["week"],
        ),
        partial(
            get_input_location(data_folder, "forecast_requests").write,
            loaded_requests.records.select(*REQUESTS_SCHEMA.names),
        ),
        partial(get_input_location(data_folder, "product_catalog").write, products_df),
        partial(get_input_location(data_folder, "depot_towns").write, depots_df),
    ]
    run_concurrently(data_folder.spark, writes)
    for kind, loaded in (("sales", loaded_sales), ("request", loaded_requests)):
        log.info(
            "Imported %d %s lines and set %d aside",
            loaded.records.count(),
            kind,
            loaded.quarantine.count(),
        )


def summarize_imported_members(data_folder: Folder) -> DataFrame:
    """Summarize product and depot usage across the four imported tables, to check referential integrity."""
    tables = ("sales_history", "forecast_requests", "product_catalog", "depot_towns")
    return summarize_member_usage(*(read_input(data_folder, table) for table in tables))


def _read_unique_key_table(
    location: Folder, schema: StructType, header_names: Mapping[str, str]
) -> DataFrame:
    """Read a CSV table whose first column must be a unique, non-null key; duplicates would fan out joined sales."""
    df = read_table(location.spark, location.path, schema, header_names)
    key = schema.names[0]
    invalid_keys = df.groupBy(key).count().filter(f"count > 1 OR {key} IS NULL").take(5)
    if invalid_keys:
        raise ValueError(
            f"{location.path} has a missing or repeated {key}: {[row[key] for row in invalid_keys]}"
        )
    return df
