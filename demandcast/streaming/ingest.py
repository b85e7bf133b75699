"""Streaming ingestion of sales CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.csv_columns import HISTORY_COLUMNS, CsvColumn
from demandcast.operators.csv_records import prepare_for_storage, judge_lines
from demandcast.sources.csv_files import number_lines, with_file_position
from demandcast.sources.folder import Folder
from demandcast.sources.partitioned import PartitionedTable
from demandcast.streaming.job import StreamJob, Transform


def load_lines(
    lines: DataFrame,
    folder: Folder,
    columns: Sequence[CsvColumn] = HISTORY_COLUMNS,
    preprocess: Transform = lambda lines: lines,
) -> StreamJob:
    """Validate a stream of numbered lines and write them partitioned by verdict and week.

    A file must not span micro-batches. A single write per batch appends both the accepted sales and the
    quarantined lines, so the two stay consistent.
    """
    table = PartitionedTable(folder / "table", "batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(
            batch_id,
            prepare_for_storage(judge_lines(preprocess(batch_df), columns)),
            partition_by=["verdict", "week"],
        )

    return StreamJob(lines, process_batch, lambda: table.read().drop("batch"), folder)


def load_files(
    source: Folder, folder: Folder, columns: Sequence[CsvColumn] = HISTORY_COLUMNS
) -> StreamJob:
    """Ingest CSV files moved into ``source`` using :func:`load_lines`. ``file_id`` is a hash of the file path."""
    raw_lines = with_file_position(source.spark.readStream.text(source.path))
    return load_lines(
        raw_lines,
        folder,
        columns,
        lambda batch_df: number_lines(batch_df).withColumn(
            "file_id", F.xxhash64("file_name")
        ),
    )
