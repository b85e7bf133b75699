"""Array-backed regression trees and the NumPy routines that a task runs on each block of rows.

Bin matrices have one row per example and are stored in column-major order. Indexes are in range by
construction, so ``take`` uses ``mode="wrap"``, which is twice as fast as NumPy's default ``mode="raise"``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row goes to node ``left`` if its ``feature`` is at most ``cut``, otherwise to ``left + 1``. A leaf points to
# itself. ``total`` is the sum of the residuals. The root has ``path`` 1, and the children of p have 2p and 2p + 1.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("cut", "f4"),
        ("left", "i8"),
        ("path", "i8"),
        ("rows", "f8"),
        ("total", "f8"),
    ]
)

_BIN_BITS = 24
_LAST_BIN = 2**_BIN_BITS - 1

# For this many top levels, comparing whole columns at every node is faster than a per-row node lookup.
_COMPARED_LEVELS = 5

# Joint histograms of two features fit in the CPU cache up to this many cells.
_MAX_PAIRED_CELLS = 2**14

# Up to this many bins, comparing a column with every edge is faster than a binary search per value.
_MAX_COMPARED_BINS = 64


class SplitRule(NamedTuple):
    """Split constraints for one tree, and the ``salt`` that seeds its feature sampling."""

    max_depth: int
    min_leaf_rows: int
    feature_share: float
    feature_count: int
    bin_count: int
    salt: int


class TraversalTable(NamedTuple):
    """Lookup arrays that route rows to the leaves of one or more trees in at most ``depth`` steps.

    A node's ``jump`` stores its left child index in the upper bits. Adding a bin above the split threshold carries
    into those bits, which selects the right child without a comparison.
    """

    feature: np.ndarray
    jump: np.ndarray
    depth: int

    @classmethod
    def of(cls, tree: np.ndarray) -> TraversalTable:
        """Build a traversal table from a ``NODE_DTYPE`` array."""
        return cls.of_splits(
            tree["feature"],
            tree["cut"],
            tree["left"],
            int(tree["path"].max()).bit_length() - 1,
        )

    @classmethod
    def of_splits(
        cls, feature: np.ndarray, cut: np.ndarray, left: np.ndarray, depth: int
    ) -> TraversalTable:
        """Build a traversal table from one array per node field."""
        headroom = _LAST_BIN - np.minimum(cut, _LAST_BIN).astype(np.int64)
        return cls(feature.astype(np.intp), (left << _BIN_BITS) + headroom, depth)

    def splits(self) -> dict[str, np.ndarray]:
        """Return the node arrays accepted by :meth:`of_splits`."""
        headroom = self.jump & _LAST_BIN
        cut = np.where(headroom, _LAST_BIN - headroom, np.inf).astype(np.float32)
        return {"feature": self.feature, "cut": cut, "left": self.jump >> _BIN_BITS}

    def follow(self, bins: np.ndarray, root: int = 0) -> np.ndarray:
        """Return the leaf index of each row."""
        columns = np.ascontiguousarray(bins.T)
        levels = min(self.depth, _COMPARED_LEVELS)
        flat_bins = columns.ravel()
        row_ids = np.arange(len(bins))
        node_ids = self._through_top(columns, root, levels)
        for _ in range(levels, self.depth):
            offsets = self.feature.take(node_ids, mode="wrap")
            offsets *= len(row_ids)
            offsets += row_ids
            node_ids = self.jump.take(node_ids, mode="wrap")
            node_ids += flat_bins.take(offsets, mode="wrap")
            node_ids >>= _BIN_BITS
        return node_ids

    def _through_top(self, columns: np.ndarray, root: int, levels: int) -> np.ndarray:
        """Return each row's node after the top ``levels``, evaluating every split as a bitmask over all rows."""
        conditions, frontier = self._top(root, levels)
        goes_right = np.empty((len(conditions), columns.shape[1]), bool)
        for mask, (feature, cut) in zip(goes_right, conditions, strict=True):
            np.greater(columns[feature], cut, out=mask)
        bitmasks = np.packbits(goes_right, axis=1)
        paths = np.zeros(columns.shape[1], np.uint8)
        for _ in range(levels):
            paths += paths
            paths += np.unpackbits(bitmasks[0], count=len(paths))
            # For each row, select the bits of the subtree it descends into.
            left = bitmasks[1 : len(bitmasks) // 2 + 1]
            right = bitmasks[len(bitmasks) // 2 + 1 :]
            bitmasks = left ^ ((left ^ right) & bitmasks[0])
        return np.array(frontier).take(paths, mode="wrap")

    def _top(self, node: int, levels: int) -> tuple[list[tuple[int, int]], list[int]]:
        """Return the (feature, cut) pairs of the top ``levels`` in preorder, and the nodes directly below them."""
        if not levels:
            return [], [node]
        left, headroom = divmod(self.jump.item(node), 2**_BIN_BITS)
        left_splits, left_nodes = self._top(left, levels - 1)
        right_splits, right_nodes = self._top(left + (headroom > 0), levels - 1)
        return [
            (self.feature.item(node), _LAST_BIN - headroom),
            *left_splits,
            *right_splits,
        ], left_nodes + right_nodes


class TreeEnsemble(NamedTuple):
    """Trees stored in a shared node array, with the upper bin ``edges`` of each feature."""

    edges: np.ndarray
    routes: TraversalTable
    roots: np.ndarray
    value: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across all trees."""
        return sum(
            self.value.take(self.routes.follow(bins, root), mode="wrap")
            for root in self.roots
        )

    def predict_swapped(self, bins: np.ndarray, donor_bins: np.ndarray) -> np.ndarray:
        """Predict each row unchanged, then with each feature in turn replaced by its value in ``donor_bins``."""
        predictions = np.repeat(self.predict(bins)[:, None], 1 + bins.shape[1], axis=1)
        for feature in range(bins.shape[1]):
            changed_rows = np.flatnonzero(bins[:, feature] != donor_bins[:, feature])
            swapped = take_rows(bins, changed_rows)
            swapped[:, feature] = donor_bins[changed_rows, feature]
            predictions[changed_rows, 1 + feature] = self.predict(swapped)
        return predictions


def bin_edges(values: np.ndarray, bin_count: int) -> np.ndarray:
    """Compute the upper edges of roughly equal-frequency bins. Low-cardinality input gets one bin per value."""
    distinct, counts = np.unique(values, return_counts=True)
    cumulative_counts = counts.cumsum()
    edges = np.full(bin_count, sys.float_info.max)
    start = 0
    for bin_index in range(min(bin_count, len(distinct)) - 1):
        binned_rows = cumulative_counts[start] - counts[start]
        remaining_bins = bin_count - bin_index
        target_end = np.abs(
            cumulative_counts
            - binned_rows
            - (len(values) - binned_rows) / remaining_bins
        ).argmin()
        start = 1 + max(start, min(target_end, len(distinct) - remaining_bins))
        edges[bin_index] = distinct[start - 1] / 2 + distinct[start] / 2
    return edges


def to_bins(features, edges: np.ndarray) -> np.ndarray:
    """Convert an Arrow array of feature lists to a matrix of bin indexes."""
    values = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(edges))
    bins = np.empty(values.shape, np.min_scalar_type(edges.shape[1] - 1), order="F")
    for feature, feature_edges in enumerate(edges):
        column = np.ascontiguousarray(values[:, feature])
        feature_bins = bins[:, feature]
        if len(feature_edges) > _MAX_COMPARED_BINS:
            feature_bins[:] = feature_edges[:-1].searchsorted(column)
        else:
            feature_bins[:] = len(feature_edges) - 1
            for edge in feature_edges[:-1]:
                feature_bins -= (column <= edge).view(np.uint8)
    return bins


def take_rows(bins: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Select rows from a bin matrix, preserving its column-major layout."""
    return bins.T.take(row_ids, axis=1, mode="wrap").T


def splitmix64(keys: np.ndarray, salt: int) -> np.ndarray:
    """Hash each key to a uniformly distributed 64-bit value with the SplitMix64 finalizer."""
    hashes = keys.astype(np.uint64) ^ np.uint64(salt)
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> 31)


def quantize_for_exact_sum(values: np.ndarray, magnitude: float) -> np.ndarray:
    """Round values just enough to sum exactly in any order, given that their absolute sum is ``magnitude``."""
    fraction_bits = 52 - math.frexp(magnitude)[1]
    return np.ldexp(np.rint(np.ldexp(values, fraction_bits)), -fraction_bits)


def make_leaves(
    path: np.ndarray, rows: np.ndarray, total: np.ndarray, start: int = 0
) -> np.ndarray:
    """Create leaf nodes indexed from ``start``."""
    nodes = np.zeros(len(path), NODE_DTYPE)
    nodes["cut"], nodes["left"] = np.inf, start + np.arange(len(path))
    nodes["path"], nodes["rows"], nodes["total"] = path, rows, total
    return nodes


def find_splittable_leaves(tree: np.ndarray, start: int, rule: SplitRule) -> np.ndarray:
    """Return the indexes of leaves from ``start`` onward that meet the depth and size limits for a split."""
    leaves = tree[start:]
    return start + np.flatnonzero(
        (leaves["path"] < 2**rule.max_depth)
        & (leaves["rows"] >= 2 * rule.min_leaf_rows)
    )


def prune_to_depth(tree: np.ndarray, depth: int) -> np.ndarray:
    """Return a copy of the tree in which the nodes at ``depth`` become leaves."""
    within_depth = tree["path"] < 2 ** (depth + 1)
    pruned = tree[within_depth]
    pruned["left"] = (within_depth.cumsum() - 1)[pruned["left"]]
    leaf_ids = np.flatnonzero(pruned["path"] >= 2**depth)
    pruned["feature"][leaf_ids], pruned["cut"][leaf_ids], pruned["left"][leaf_ids] = (
        0,
        np.inf,
        leaf_ids,
    )
    return pruned


def find_rows_in_nodes(
    nodes: np.ndarray, node_count: int, row_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of rows assigned to any of ``nodes``, and the position of each row's node in ``nodes``."""
    positions = np.full(node_count, -1)
    positions[nodes] = np.arange(len(nodes))
    positions = positions.take(row_nodes, mode="wrap")
    row_ids = np.flatnonzero(positions >= 0)
    return row_ids, positions.take(row_ids, mode="wrap")


def iter_histograms(
    bins: np.ndarray,
    residuals: np.ndarray,
    node_positions: np.ndarray,
    node_count: int,
    bin_count: int,
) -> Iterator[np.ndarray]:
    """Yield one histogram per feature, with row counts and residual sums by node and bin."""
    offsets = node_positions * bin_count
    stats = _pack_residual_stats(residuals)
    for column in np.ascontiguousarray(bins.T):
        histogram = np.zeros(node_count * bin_count, complex)
        np.add.at(histogram, offsets + column, stats)
        yield histogram.view(float).reshape(node_count, bin_count, 2).transpose(2, 0, 1)


def add_to_histograms(
    totals: np.ndarray,
    bins: np.ndarray,
    residuals: np.ndarray,
    node_positions: np.ndarray,
) -> None:
    """Accumulate row counts and residual sums into ``totals`` in place, by feature, node and bin."""
    offsets = node_positions * totals.shape[2]
    stats = _pack_residual_stats(residuals)
    for histogram, column in zip(
        totals.view(complex).reshape(len(totals), -1), bins.T, strict=True
    ):
        np.add.at(histogram, offsets + column, stats)


def aggregate_histograms(
    batches: Iterable[tuple], node_count: int, rule: SplitRule
) -> np.ndarray:
    """Build histograms from ``batches`` of (bins, residuals, node_positions) with :func:`add_to_histograms`.

    With few nodes, features are accumulated pairwise in joint histograms, which are marginalized at the end.
    """
    feature_count = rule.feature_count
    bin_count = rule.bin_count
    if node_count * bin_count**2 > _MAX_PAIRED_CELLS:
        totals = np.zeros((feature_count, node_count, bin_count, 2))
        for batch in batches:
            add_to_histograms(totals, *batch)
        return totals
    paired_totals = np.zeros(
        (math.ceil(feature_count / 2), node_count, bin_count**2, 2)
    )
    for bins, residuals, node_positions in batches:
        paired_bins = bins[:, ::2] * np.uint16(bin_count)
        paired_bins[:, : feature_count // 2] += bins[:, 1::2]
        add_to_histograms(paired_totals, paired_bins, residuals, node_positions)
    joint_histograms = paired_totals.view(complex).reshape(
        -1, node_count, bin_count, bin_count
    )
    marginals = np.stack(
        [joint_histograms.sum(axis=3), joint_histograms.sum(axis=2)], axis=1
    )
    return marginals.view(float).reshape(-1, node_count, bin_count, 2)[:feature_count]


def _pack_residual_stats(residuals: np.ndarray) -> np.ndarray:
    # Pack each row's count and residual into a complex number to accumulate both in one pass.
    stats = np.ones(len(residuals), complex)
    stats.imag = residuals
    return stats


def split(
    tree: np.ndarray, nodes: np.ndarray, histograms: Iterable, rule: SplitRule
) -> np.ndarray:
    """Return the tree with each of ``nodes`` split on the sampled feature and cut that most reduce squared error."""
    hashes = splitmix64(
        tree["path"][nodes, None] * rule.feature_count + np.arange(rule.feature_count),
        rule.salt,
    )
    is_sampled = (
        hashes
        <= np.sort(hashes)[
            :, math.ceil(rule.feature_share * rule.feature_count) - 1, None
        ]
    )
    rows = tree["rows"][nodes, None]
    total = tree["total"][nodes, None]
    idx = np.arange(len(nodes))
    best = np.zeros((5, len(nodes)))
    for feature, (counts, sums) in enumerate(histograms):
        left_rows = counts.cumsum(axis=1, dtype=float)
        left_total = sums.cumsum(axis=1)
        right_rows = rows - left_rows
        gain = (left_total - left_rows * (total / rows)) ** 2 / np.maximum(
            left_rows * right_rows, 1
        )
        gain *= np.minimum(left_rows, right_rows) >= rule.min_leaf_rows
        cut = gain.argmax(axis=1)
        candidate = [
            gain[idx, cut],
            np.full(len(nodes), feature),
            cut,
            left_rows[idx, cut],
            left_total[idx, cut],
        ]
        best = np.where(
            is_sampled[:, feature] & (candidate[0] > best[0]), candidate, best
        )

    parents = nodes[best[0] > 0]
    _, feature, cut, left_rows, left_total = best[:, best[0] > 0]
    path, rows, total = (tree[name][parents] for name in ("path", "rows", "total"))
    pairs = (
        (2 * path, 2 * path + 1),
        (left_rows, rows - left_rows),
        (left_total, total - left_total),
    )
    new_tree = np.concatenate(
        [
            tree,
            make_leaves(*(np.column_stack(pair).ravel() for pair in pairs), len(tree)),
        ]
    )
    new_tree["feature"][parents], new_tree["cut"][parents] = feature, cut
    new_tree["left"][parents] = len(tree) + 2 * np.arange(len(parents))
    return new_tree


def grow_subtrees(
    roots: np.ndarray,
    bins: np.ndarray,
    residuals: np.ndarray,
    node_ids: np.ndarray,
    rule: SplitRule,
) -> np.ndarray:
    """Grow complete subtrees below ``roots`` from all of their rows. ``node_ids`` maps each row to its root."""
    tree = make_leaves(roots["path"], roots["rows"], roots["total"])
    start = 0
    while len(leaves := find_splittable_leaves(tree, start, rule)):
        start = len(tree)
        row_ids, node_positions = find_rows_in_nodes(leaves, start, node_ids)
        bins = bins.take(row_ids, axis=0)
        residuals = residuals.take(row_ids)
        node_ids = node_ids.take(row_ids)
        tree = split(
            tree,
            leaves,
            iter_histograms(
                bins, residuals, node_positions, len(leaves), rule.bin_count
            ),
            rule,
        )
        node_ids = tree["left"][node_ids] + (
            bins[np.arange(len(node_ids)), tree["feature"][node_ids]]
            > tree["cut"][node_ids]
        )
    return tree
