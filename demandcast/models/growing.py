"""Distributed training of a single regression tree, following PLANET (Panda et al., VLDB 2009).

Features are binned once for all trees, and cached in blocks at one byte per value. For each upper level of a tree,
one pass aggregates histograms by node. Deep levels have too many nodes for that, so their rows are shuffled by node
once, and tasks grow the subtrees locally. All sums are exact, so the tree does not depend on the partitioning.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.lineage import broadcast, checkpointed
from demandcast.models import splits
from demandcast.models.splits import (
    TraversalTable,
    SplitRule,
    grow_subtrees,
    find_rows_in_nodes,
    quantize_for_exact_sum,
    take_rows,
    to_bins,
    aggregate_histograms,
)

_BIN_SAMPLE_ROWS = 50_000
_BLOCK_ROWS = 30_000
_MIN_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_TASK = 4_000_000

# Once a level has too many nodes for histograms, a subtree with at most this many rows is grown in a single task.
_BRANCH_ROWS = 300_000
_MAX_NODES_PER_PASS = 512

# Above this many tasks, use treeReduce to merge histograms on the executors before they reach the driver.
_MAX_DIRECT_RESULTS = 48


class BinnedDataset(NamedTuple):
    """Cached ``blocks`` of (bins, labels, row_hashes, held_out), and the upper bin ``edges`` of each feature.

    ``mean_label`` and ``label_sizes`` (the sum of absolute labels) are computed over the training rows.
    """

    spark: SparkSession
    blocks: RDD | None
    edges: np.ndarray | None
    train_rows: int
    valid_rows: int
    mean_label: float = 0.0
    label_sizes: float = 0.0


@contextmanager
def held(blocks: RDD) -> Iterator[RDD]:
    """Persist ``blocks`` within the context, with a batch size of 1 so they can be zipped without reserializing."""
    cached = blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        yield cached
    finally:
        cached.unpersist()


@contextmanager
def binned(
    examples: DataFrame, features: Column, held_out: Column, bin_count: int
) -> Iterator[BinnedDataset]:
    """Bin the ``features`` array and yield a cached dataset. ``examples`` must have ``row_id`` and ``label`` columns.

    Bin edges are quantiles of a bounded sample of the training rows (those not ``held_out``). If there are no
    training rows, nothing is binned.
    """
    spark = examples.sparkSession
    row_hash = F.xxhash64(F.lit("tree"), "row_id").alias("lot")
    df = examples.select(
        features.alias("features"),
        F.col("label").cast("double"),
        row_hash,
        held_out.alias("held_out"),
    )
    train_rows, valid_rows = df.selectExpr(
        "count_if(NOT held_out)", "count_if(held_out)"
    ).first()
    if not train_rows:
        yield BinnedDataset(spark, None, None, 0, valid_rows)
        return
    sample = df.filter(
        f"NOT held_out AND pmod(lot, {math.ceil(train_rows / _BIN_SAMPLE_ROWS)}) = 0"
    )
    values = sample.select("features").toArrow()["features"].combine_chunks()
    by_feature = values.flatten().to_numpy().reshape(len(values), -1).T
    edges = np.array(
        [splits.bin_edges(feature_values, bin_count) for feature_values in by_feature]
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def serialize_block(chunks: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch(
                {"block": [pickle.dumps(tuple(map(np.concatenate, zip(*chunks))))]}
            )

        chunks = []
        for batch in batches:
            chunks.append(
                (to_bins(batch["features"], edges), *map(np.asarray, batch.columns[1:]))
            )
            if sum(len(chunk[0]) for chunk in chunks) >= _BLOCK_ROWS:
                yield serialize_block(chunks)
                chunks = []
        if chunks:
            yield serialize_block(chunks)

    row_count = train_rows + valid_rows
    cores = spark.sparkContext.defaultParallelism
    task_waves = math.ceil(row_count / (cores * _MAX_ROWS_PER_TASK))
    num_partitions = min(math.ceil(row_count / _MIN_ROWS_PER_TASK), task_waves * cores)
    packed = df.mapInArrow(pack_blocks, "block binary").repartition(num_partitions)
    # Checkpoint so that a lost partition is restored in the same order as the predictions it is zipped with.
    with held(
        packed.rdd.map(lambda row: pickle.loads(row.block))
    ) as blocks, checkpointed(spark, blocks):
        labels = blocks.map(lambda block: block[1][~block[3]])
        abs_label_sum = labels.map(lambda y: np.abs(y).sum()).sum()
        mean_label = float(
            labels.map(lambda y: quantize_for_exact_sum(y, abs_label_sum).sum()).sum()
            / train_rows
        )
        yield BinnedDataset(
            spark, blocks, edges, train_rows, valid_rows, mean_label, abs_label_sum
        )


def grow_tree(sampled_blocks: RDD, rule: SplitRule) -> np.ndarray:
    """Fit a regression tree to blocks of (bins, residuals) and return its nodes."""
    with held(sampled_blocks) as blocks:
        histograms = _level_histograms(
            blocks, splits.make_leaves([1], [0], [0]), np.array([0]), {}, rule
        )
        row_count, residual_sum = histograms[0][0].sum(axis=1)
        tree = splits.make_leaves([1], [row_count], [residual_sum])
        nodes, deferred, parent_hists = (
            splits.find_splittable_leaves(tree, 0, rule),
            [],
            {},
        )
        while len(nodes):
            if (
                deferred
                or len(nodes) > _MAX_NODES_PER_PASS
                or row_count <= _BRANCH_ROWS
            ):
                is_small = tree["rows"][nodes] <= _BRANCH_ROWS
                deferred += nodes[is_small].tolist()
                if not len(nodes := nodes[~is_small]):
                    break
            if (first_new_node := len(tree)) > 1:
                histograms = _level_histograms(blocks, tree, nodes, parent_hists, rule)
            tree = splits.split(tree, nodes, np.stack(histograms, axis=2), rule)
            parent_hists = dict(
                zip(tree["path"][nodes].tolist(), histograms, strict=True)
            )
            nodes = splits.find_splittable_leaves(tree, first_new_node, rule)
        return (
            _grow_subtrees_distributed(blocks, tree, np.array(deferred), rule)
            if deferred
            else tree
        )


def _level_histograms(
    blocks: RDD,
    tree: np.ndarray,
    nodes: np.ndarray,
    parent_hists: dict[int, np.ndarray],
    rule: SplitRule,
) -> list[np.ndarray]:
    """Compute histograms for ``nodes``, using histogram subtraction to derive the larger of two siblings."""
    nodes_by_path: dict[int, int] = {}
    for node in nodes[np.argsort(tree["rows"][nodes])]:
        if (path := int(tree["path"][node])) ^ 1 not in nodes_by_path:
            nodes_by_path[path] = node
    traversal = TraversalTable.of(tree)
    scan_nodes = np.array(list(nodes_by_path.values()))

    def select_node_rows(block: tuple) -> tuple:
        bins, residuals = block
        if len(traversal.jump) == 1:
            return bins, residuals, np.zeros(len(bins), np.intp)
        row_idx, node_idx = find_rows_in_nodes(
            scan_nodes, len(traversal.jump), traversal.follow(bins)
        )
        return take_rows(bins, row_idx), residuals.take(row_idx), node_idx

    def aggregate_partition(partition: Iterator[tuple]) -> Iterator[np.ndarray]:
        yield aggregate_histograms(
            map(select_node_rows, partition), len(scan_nodes), rule
        ).transpose(0, 3, 1, 2)

    partial_hists = blocks.mapPartitions(aggregate_partition)
    reduce_fn = (
        partial_hists.reduce
        if blocks.getNumPartitions() <= _MAX_DIRECT_RESULTS
        else partial_hists.treeReduce
    )
    hists = dict(
        zip(nodes_by_path, np.moveaxis(reduce_fn(operator.add), 2, 0), strict=True)
    )
    paths = tree["path"][nodes].tolist()
    return [
        hists[path] if path in hists else parent_hists[path // 2] - hists[path ^ 1]
        for path in paths
    ]


def _grow_subtrees_distributed(
    blocks: RDD, tree: np.ndarray, nodes: np.ndarray, rule: SplitRule
) -> np.ndarray:
    """Grow the subtrees below ``nodes`` in parallel, in batches of bounded row count, and return the full tree."""
    row_counts = tree["rows"][nodes]
    _, batch_starts = np.unique(
        (row_counts.cumsum() - row_counts) // _BRANCH_ROWS, return_index=True
    )
    batches = np.split(nodes, batch_starts[1:])

    with broadcast(
        blocks.context,
        (tuple(TraversalTable.of(tree)), [tree[batch] for batch in batches]),
    ) as tree_bc:

        def key_by_batch(block: tuple) -> Iterator[tuple]:
            (bins, residuals), traversal = block, TraversalTable(*tree_bc.value[0])
            row_idx, node_idx = find_rows_in_nodes(
                nodes, len(traversal.jump), traversal.follow(bins)
            )
            order = np.argsort(node_idx)
            for batch_id, indices in enumerate(
                np.split(order, node_idx[order].searchsorted(batch_starts[1:]))
            ):
                if len(indices):
                    root_idx = (node_idx[indices] - batch_starts[batch_id]).astype(
                        np.min_scalar_type(len(nodes))
                    )
                    yield batch_id, (
                        take_rows(bins, row_idx[indices]),
                        residuals[row_idx[indices]],
                        root_idx,
                    )

        def grow_batch(group: tuple) -> tuple[int, np.ndarray]:
            batch_id, chunks = group
            return batch_id, grow_subtrees(
                tree_bc.value[1][batch_id], *map(np.concatenate, zip(*chunks)), rule
            )

        num_partitions = min(len(batches), 2 * blocks.getNumPartitions())
        subtrees_by_batch = (
            blocks.flatMap(key_by_batch)
            .groupByKey(num_partitions, int)
            .map(grow_batch)
            .collectAsMap()
        )

    node_arrays, node_count = [tree], len(tree)
    for batch_id, roots in enumerate(batches):
        subtrees = subtrees_by_batch.pop(batch_id).copy()
        new_node_count = len(subtrees) - len(roots)
        subtrees["left"] = np.concatenate(
            [roots, node_count + np.arange(new_node_count)]
        )[subtrees["left"]]
        tree[roots] = subtrees[: len(roots)]
        node_arrays.append(subtrees[len(roots) :])
        node_count += new_node_count
    return np.concatenate(node_arrays)
