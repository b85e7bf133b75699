"""Load CSV lines into Parquet tables and quarantine the lines that cannot be loaded."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from demandcast.lineage import materialize
from demandcast.operators import csv_records
from demandcast.operators.csv_columns import HISTORY_COLUMNS, REQUEST_COLUMNS, CsvColumn
from demandcast.schema import CSV_LINES_SCHEMA
from demandcast.sources.csv_files import read_lines
from demandcast.sources.folder import Folder

_LOAD_METADATA_FILE = "_loaded.json"


class LoadResult(NamedTuple):
    """The loaded records and the quarantined lines with their rejection reasons."""

    records: DataFrame
    quarantine: DataFrame


def read_numbered_lines(source: Folder) -> DataFrame:
    """Read numbered lines from the CSV files at ``source``, or from a table if the path ends in ``.parquet``."""
    if source.path.rstrip("/").endswith(".parquet"):
        return source.read(CSV_LINES_SCHEMA)
    return read_lines(source.spark, source.path)


def load_history(
    lines: DataFrame, folder: Folder, columns: Sequence[CsvColumn] = HISTORY_COLUMNS
) -> LoadResult:
    """Overwrite the sales in ``folder``. Lines are parsed once, into a table partitioned by verdict and week."""
    return _read_stored_history(folder, _write_history(lines, folder, columns))


def load_history_if_changed(
    source: Folder, signature: str, folder: Folder
) -> LoadResult:
    """Load ``source`` as in :func:`load_history`, unless ``folder`` has a complete load with this ``signature``."""
    metadata = folder.read_note(_LOAD_METADATA_FILE)
    is_complete = (folder / "sales").is_complete() and (
        folder / "quarantine"
    ).is_complete()
    if not (is_complete and metadata and metadata["signature"] == signature):
        schema = _write_history(read_numbered_lines(source), folder, HISTORY_COLUMNS)
        folder.write_json(
            _LOAD_METADATA_FILE,
            metadata := {"signature": signature, "schema": schema.jsonValue()},
        )
    return _read_stored_history(folder, StructType.fromJson(metadata["schema"]))


def load_requests(
    lines: DataFrame, folder: Folder, columns: Sequence[CsvColumn] = REQUEST_COLUMNS
) -> LoadResult:
    """Overwrite the requests in ``folder``, keeping the first valid line per id and quarantining duplicates."""
    validated = materialize(csv_records.judge_lines(lines, columns))
    deduplicated = (folder / "requests").write(
        csv_records.deduplicate_by_id(csv_records.select_accepted(validated))
    )
    quarantined = csv_records.select_rejected(validated).unionByName(
        csv_records.find_duplicate_requests(validated, deduplicated)
    )
    return LoadResult(deduplicated, (folder / "quarantine").write(quarantined))


def _write_history(
    lines: DataFrame, folder: Folder, columns: Sequence[CsvColumn]
) -> StructType:
    folder.write_json(_LOAD_METADATA_FILE, None)
    validated = csv_records.judge_lines(lines, columns).filter(
        "verdict IN ('accepted', 'rejected')"
    )
    stored = (folder / "sales").write(
        csv_records.prepare_for_storage(validated), partition_by=["verdict", "week"]
    )
    (folder / "quarantine").write(csv_records.select_rejected(stored))
    return stored.schema


def _read_stored_history(folder: Folder, schema: StructType) -> LoadResult:
    stored = (folder / "sales").read(schema).select(*schema.names)
    return LoadResult(
        csv_records.select_accepted(stored),
        (folder / "quarantine").read(csv_records.select_rejected(stored).schema),
    )
