"""Tables that are written and repaired incrementally, one week or micro-batch at a time."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandcast.functions.hashing import table_checksum
from demandcast.session import repartition_if_large, create_local_df
from demandcast.sources.folder import Folder

log = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema.json"
_DIGEST_FILE = "_digest.json"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by an integer column, with each partition committed independently.

    Readers never see a partially written partition, and rewriting one overwrites it, so loads are idempotent.
    """

    folder: Folder
    column: str = "week"

    def complete_parts(self) -> list[int]:
        """Return the values of the fully written partitions in ascending order."""
        return _list_complete_numbers(self.folder, f"{self.column}=")

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read all complete partitions, optionally restricted to ``partitions``."""
        spark = self.folder.spark
        schema = StructType.fromJson(self.folder.read_json(_SCHEMA_FILE))
        paths = [
            self._part(partition).path
            for partition in self.complete_parts()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return create_local_df(spark, [], schema)
        reader = spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(*schema.names)

    def replace(
        self, partition: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite one partition with ``df``, leaving all other partitions untouched."""
        self._declare(df.withColumn(self.column, F.lit(partition)).schema)
        self._part(partition).write(df.drop(self.column), partition_by)

    def synchronize(self, df: DataFrame) -> None:
        """Make the table match ``df`` by overwriting only the changed partitions, in ascending order.

        Each partition stores a checksum of its source rows. The last partition is reloaded at the end because
        it is the most likely to have received new rows in the meantime.
        """
        self._declare(df.schema)
        source_checksums = dict(
            df.groupBy(self.column).agg(table_checksum("*")).collect()
        )
        complete = self.complete_parts()
        expected = dict.fromkeys(complete, "empty") | source_checksums
        current = {
            partition: self._part(partition).read_note(_DIGEST_FILE)
            for partition in complete
        }
        for partition in [
            *(p for p in sorted(expected) if expected[p] != current.get(p)),
            *sorted(source_checksums)[-1:],
        ]:
            self.replace(partition, df.filter(F.col(self.column) == partition))
            self._part(partition).write_json(_DIGEST_FILE, expected[partition])

    def read_or_build(
        self, partitions: Sequence[int], build: Callable[[list[int]], DataFrame]
    ) -> DataFrame:
        """Read ``partitions``, first building any missing or incomplete ones with a single call to ``build``."""
        with self.folder.build_lock():
            missing = sorted(set(partitions) - set(self.complete_parts()))
            if missing:
                log.info("Building %s %s of %s", self.column, missing, self.folder.path)
                self._add(missing, build(missing))
            return self.read(partitions)

    def _add(self, partitions: Sequence[int], df: DataFrame) -> None:
        self._declare(df.schema)
        for partition in partitions:
            self._part(partition).claim()
        (
            df.filter(F.col(self.column).isin(*partitions))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.column)
            .parquet(self.folder.path)
        )
        for partition in partitions:
            self._part(partition).mark_complete()

    def _declare(self, schema: StructType) -> None:
        """Save the schema on the first write so that even an empty table can be read."""
        if self.folder.read_note(_SCHEMA_FILE) is None:
            self.folder.write_json(_SCHEMA_FILE, schema.jsonValue())

    def _part(self, partition: int) -> Folder:
        return self.folder / f"{self.column}={partition}"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table stored as versioned deltas, where reads return the latest row for each key.

    The cost of an upsert scales with the number of changed rows, not the table size. A full snapshot is written
    every ``snapshot_every`` versions, so a read never merges more than that many.
    """

    folder: Folder
    keys: tuple[str, ...]
    snapshot_every: int = 32

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return self._changes.complete_parts()

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have one row per key. Replaying a version with the same rows is idempotent."""
        self._changes.replace(version, df)
        if version - self._last_snapshot(version) >= self.snapshot_every:
            self._snapshots.replace(version, self.read(version))

    def restart(self, df: DataFrame, version: int) -> None:
        """Reset the table contents to ``df`` as of ``version``. Takes effect with the next upsert."""
        self._snapshots.replace(version, df)

    def read(
        self, version: int | None = None, *, joined_on: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest row for each key as of ``version``, which defaults to the most recent.

        If a large table is then joined on some of its keys, pass them as ``joined_on`` so the join reuses the shuffle.
        """
        if version is None:
            version = max(self.versions(), default=0)
        snapshot_version = self._last_snapshot(version)
        df = self._changes.read(range(snapshot_version + 1, version + 1))
        if snapshot_version >= 0:
            df = df.unionByName(self._snapshots.read([snapshot_version]))
        df = repartition_if_large(df, joined_on or self.keys, df.count())
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        ranked = df.withColumn("_age", F.row_number().over(newest_first))
        return ranked.filter(F.col("_age") == 1).drop("_age", "version")

    @property
    def _changes(self) -> PartitionedTable:
        return PartitionedTable(self.folder / "changes", "version")

    @property
    def _snapshots(self) -> PartitionedTable:
        return PartitionedTable(self.folder / "snapshots", "version")

    def _last_snapshot(self, version: int) -> int:
        return max(
            (v for v in self._snapshots.complete_parts() if v <= version), default=-1
        )


@dataclass(frozen=True)
class RollingVersions:
    """Versioned state that each micro-batch rewrites based on the previous version.

    Spark replays at most the last batch, so two versions suffice. Older ones are deleted if this run created them.
    """

    folder: Folder

    def latest(self, before: int | None = None) -> Folder | None:
        """Return the latest complete version, optionally limited to batch ids less than ``before``."""
        versions = self._earlier(before)
        return versions[-1] if versions else None

    def store(self, batch_id: int, save: Callable[[Folder], object]) -> Folder:
        """Write the version for ``batch_id`` by calling ``save``, and return its folder."""
        version = self.folder / f"batch={batch_id}"
        version.create()
        save(version)
        version.mark_complete()
        for outdated in self._earlier(batch_id)[:-1]:
            outdated.discard()
        return version

    def _earlier(self, before: int | None) -> list[Folder]:
        batch_ids = _list_complete_numbers(self.folder, "batch=")
        return [
            self.folder / f"batch={batch_id}"
            for batch_id in batch_ids
            if before is None or batch_id < before
        ]


def _list_complete_numbers(folder: Folder, prefix: str) -> list[int]:
    return sorted(
        int(name.removeprefix(prefix))
        for name in folder.complete_child_names()
        if name.startswith(prefix)
    )
