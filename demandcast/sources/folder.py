"""Folder abstraction for storing tables, models and JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import re
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, Protocol, TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandcast.functions.hashing import table_checksum

log = logging.getLogger(__name__)

# Spark writes this file last, so its absence indicates an incomplete write.
COMPLETE_MARKER = "_SUCCESS"

# Suffix of the hidden sidecar file that marks a folder as owned by this library and safe to overwrite.
_CLAIM_SUFFIX = ".demandcast"

_build_locks: dict[str, threading.RLock] = {}
_built_in_this_run: set[str] = set()


class Savable(Protocol):
    """A fitted model that can be saved to a folder."""

    def save(self, folder: Folder) -> None: ...


M = TypeVar("M", bound=Savable)


@dataclass(frozen=True)
class Folder:
    """The location of a table or model, or a parent of several; ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def child_names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        names = (path.rpartition("/")[2] for path in self._matches("*"))
        return sorted(name for name in names if not name.endswith(_CLAIM_SUFFIX))

    def complete_child_names(self) -> list[str]:
        """Return the sorted names of the direct subfolders that have a success marker."""
        return sorted(
            path.split("/")[-2] for path in self._matches(f"*/{COMPLETE_MARKER}")
        )

    def signature(self) -> str:
        """Return a checksum of the path, size and modification time of every data file at or under this path.

        Spark lists the files and sums their hashes on the executors, without opening them or collecting the listing.
        """
        try:
            files_df = (
                self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", "true")
                .load(self.path)
            )
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return "absent"
        metadata_df = files_df.select("path", "length", "modificationTime")
        return (
            metadata_df.coalesce(self.spark.sparkContext.defaultParallelism)
            .select(table_checksum("*"))
            .first()[0]
        )

    def is_complete(self) -> bool:
        """Return whether the last write to this folder completed."""
        return (self / COMPLETE_MARKER).exists()

    def mark_complete(self) -> None:
        """Write the success marker to record that this folder is fully written."""
        (self / COMPLETE_MARKER)._write_bytes(b"")

    def claim(self) -> str:
        """Mark this folder as owned by the library and return its path for overwriting.

        Raises ``FileExistsError`` if the folder is not empty and has no ownership marker.
        """
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        ownership_marker = Folder(
            self.spark, f"{parent}{separator}.{name}{_CLAIM_SUFFIX}"
        )
        if not ownership_marker.exists():
            if self.child_names():
                raise FileExistsError(
                    f"{self.path} was not written by demandcast, and will not be replaced."
                )
            ownership_marker._write_bytes(b"")
        return self.path

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON document to the file ``name``."""
        (self / name)._write_bytes(json.dumps(document, indent=1).encode())

    def read_json(self, name: str) -> Any:
        """Read a document written by :meth:`write_json`."""
        file_system, path = (self / name)._hadoop()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read_note(self, name: str) -> Any:
        """Like :meth:`read_json`, but return None if the file is missing or invalid, e.g. after a partial write."""
        try:
            return self.read_json(name) if (self / name).exists() else None
        except json.JSONDecodeError:
            return None

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the Parquet table in this folder."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the Parquet table in this folder with ``df``, and read it back."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.claim())
        if not self.is_complete():
            self.mark_complete()
        return self.read(df.schema).select(*df.columns)

    def write_temporary(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this folder and read it back. The folder must be new, and is deleted on application exit."""
        df.write.mode("errorifexists").parquet(self.path)
        _built_in_this_run.add(self.path)
        file_system, path = self._hadoop()
        file_system.deleteOnExit(path)
        return self.read(df.schema)

    def create(self) -> None:
        """Create this folder if it does not exist."""
        file_system, path = self._hadoop()
        if not file_system.exists(path) and file_system.mkdirs(path):
            _built_in_this_run.add(self.path)

    def discard(self) -> None:
        """Delete this folder only if the current run created it with :meth:`create` or :meth:`write_temporary`."""
        if self.path in _built_in_this_run:
            file_system, path = self._hadoop()
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)
            _built_in_this_run.remove(self.path)

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table in this folder, building it first if it is missing or incomplete."""
        with self.build_lock():
            if self.is_complete():
                log.info("Reusing table %s", self.path)
                return self.read()
            log.info("Building table %s", self.path)
            return self.write(build())

    def load_or_fit(self, load: Callable[[Folder], M], fit: Callable[[], M]) -> M:
        """Load the model in this folder, or fit and save it if it is missing or incomplete."""
        with self.build_lock():
            if self.is_complete():
                log.info("Loading model %s", self.path)
                return load(self)
            log.info("Fitting model %s", self.path)
            model = fit()
            model.save(self)
            self.mark_complete()
            return model

    def build_lock(self) -> threading.RLock:
        """Return the lock that prevents threads in this application from building this path concurrently."""
        return _build_locks.setdefault(self.path, threading.RLock())

    def _hadoop(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _matches(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob, fetched from the JVM as a single string."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        file_system, glob = (Folder(self.spark, escaped_path) / pattern)._hadoop()
        statuses = file_system.globStatus(glob)
        if not statuses:
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def _write_bytes(self, content: bytes) -> None:
        file_system, path = self._hadoop()
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
