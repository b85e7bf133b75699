"""Materialize, checkpoint, cache and broadcast intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import RDD, Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession

from demandcast.sources.folder import Folder

_LOCAL_MASTER = re.compile(r"local(-cluster)?(\[.*\])?")
_shared_dir_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder that all executors reach and that outlives them: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    with _shared_dir_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not context.getCheckpointDir():
            if not configured_dir and not _LOCAL_MASTER.fullmatch(context.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="demandcast-")
            )
        return Folder(spark, configured_dir or context.getCheckpointDir())


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table in the checkpoint folder and read it back.

    Unlike a checkpoint, the table supports column pruning and provides accurate size statistics for join planning.
    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise when the application ends.
    """
    scratch_dir = (
        get_checkpoint_folder(rows.sparkSession)
        / "demandcast-scratch"
        / uuid.uuid4().hex
    )
    if (scope := _scope.get()) is not None:
        scope.callback(scratch_dir.discard)
    return scratch_dir.write_temporary(rows)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` for a lazily evaluated DataFrame. An enclosing :func:`scratch_scope` destroys it on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    if (scope := _scope.get()) is not None:
        scope.callback(broadcast_var.destroy)
    return broadcast_var


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the block's :func:`materialize` and :func:`share` resources on exit. Required in loops and streams."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def checkpointed(spark: SparkSession, rows: RDD) -> Iterator[None]:
    """Lazily checkpoint ``rows`` to truncate its lineage, and delete the checkpoint files on exit."""
    get_checkpoint_folder(spark)
    checkpoint_dir = (
        Folder(spark, spark.sparkContext.getCheckpointDir()) / f"rdd-{rows.id()}"
    )
    checkpoint_dir.create()
    try:
        rows.checkpoint()
        yield
    finally:
        checkpoint_dir.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def broadcast(context: SparkContext, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` for the jobs that run inside the block, and destroy the broadcast on exit."""
    broadcast_var = context.broadcast(value)
    del value
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()
