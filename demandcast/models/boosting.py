"""Gradient boosting with squared loss and early stopping, over distributed regression trees.

``GBTRegressor`` gives its first tree full weight regardless of the learning rate, and either stops at the first
round without improvement or never stops early. Fitting one Spark ML tree per round instead would convert, sample
and bin all rows again in every round. Here rows are binned once, and only their predictions are updated.
"""

from __future__ import annotations

import logging
import math
import operator
import random
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.lineage import checkpointed
from demandcast.models.growing import BinnedDataset, grow_tree, held
from demandcast.models.splits import (
    TraversalTable,
    SplitRule,
    TreeEnsemble,
    prune_to_depth,
    splitmix64,
    quantize_for_exact_sum,
    take_rows,
    to_bins,
)
from demandcast.sources.folder import Folder

log = logging.getLogger(__name__)

_ROUNDS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Training stops after ``patience`` rounds without a lower validation error."""

    max_rounds: int = 40
    patience: int | None = 5
    learning_rate: float = 0.3
    max_depth: int = 10
    min_leaf_rows: int = 3
    row_share: float = 0.6
    feature_share: float = 0.8
    max_bins: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.row_share <= 1 and 0 < self.feature_share <= 1):
            raise ValueError(
                "row_share and feature_share must lie above 0 and be at most 1."
            )
        if not 0 <= self.max_depth <= 30 or self.min_leaf_rows < 1 or self.max_bins < 2:
            raise ValueError(
                "A tree needs a depth from 0 to 30, at least 1 row per leaf and at least 2 bins."
            )


class RoundError(NamedTuple):
    """Training and validation RMSE after a boosting round. ``valid`` is None if there are no validation rows."""

    round_no: int
    train: float
    valid: float | None


def best_round(curve: Sequence[RoundError]) -> int:
    """Return the earliest round with the lowest validation error, or the last round if there was no validation."""
    validated = [entry for entry in curve if entry.valid is not None]
    return (
        min(validated, key=lambda entry: entry.valid).round_no
        if validated
        else len(curve)
    )


@dataclass(frozen=True)
class Booster:
    """A fitted boosting model: the base prediction (mean label), the tree ensemble and the learning curve."""

    base: float
    trees: TreeEnsemble | None = None
    curve: tuple[RoundError, ...] = ()
    train_rows: int = 0
    valid_rows: int = 0

    def prediction(self, features: Column) -> Column:
        """Return the prediction for a feature array. Rows with a null array get the base prediction."""
        trees = self.trees
        if trees is None:
            return F.lit(self.base)

        @F.arrow_udf("double")
        def tree_sum(values: pa.Array) -> pa.Array:
            sums = np.zeros(len(values))
            sums[np.asarray(values.is_valid())] = trees.predict(
                to_bins(values, trees.edges)
            )
            return pa.array(sums)

        return tree_sum(features) + self.base

    def swapped_predictions(self, features: Column, permuted: Column) -> Column:
        """Return an array of the baseline prediction, then one per feature with its value taken from ``permuted``."""
        trees, base = self.trees, self.base
        if trees is None:
            return F.array_repeat(F.lit(base), F.size(features) + 1)

        @F.arrow_udf("array<double>")
        def tree_sums(values: pa.Array, permuted_values: pa.Array) -> pa.Array:
            sums = (
                trees.predict_swapped(
                    to_bins(values, trees.edges), to_bins(permuted_values, trees.edges)
                )
                + base
            )
            return pa.ListArray.from_arrays(
                np.arange(0, sums.size + 1, sums.shape[1]), sums.ravel()
            )

        return tree_sums(features, permuted)

    def save(self, folder: Folder) -> None:
        """Save the tree nodes as a table and the metadata as JSON."""
        if self.trees is not None:
            edges, traversal, roots, value = self.trees
            nodes = {
                "node": np.arange(len(value)),
                **traversal.splits(),
                "value": value,
            }
            (folder / "trees").write(folder.spark.createDataFrame(pa.table(nodes)))
            folder.write_json(
                "trees.json",
                {
                    "edges": edges.tolist(),
                    "roots": roots.tolist(),
                    "depth": traversal.depth,
                },
            )
        counts = {"train_rows": self.train_rows, "valid_rows": self.valid_rows}
        folder.write_json(
            "booster.json", {"base": self.base, "curve": self.curve, **counts}
        )

    @classmethod
    def load(cls, folder: Folder) -> Booster:
        """Load a booster written by :meth:`save`."""
        saved = folder.read_json("booster.json")
        trees = None
        curve = tuple(RoundError(*entry) for entry in saved.pop("curve"))
        if curve:
            meta = folder.read_json("trees.json")
            nodes = (folder / "trees").read().toArrow().sort_by("node")
            traversal = TraversalTable.of_splits(
                *(nodes[name].to_numpy() for name in ("feature", "cut", "left")),
                meta["depth"],
            )
            trees = TreeEnsemble(
                np.array(meta["edges"]),
                traversal,
                np.array(meta["roots"]),
                nodes["value"].to_numpy(),
            )
        return cls(trees=trees, curve=curve, **saved)


class ErrorScale(NamedTuple):
    """Error metric options: ``clamped`` clips negative predictions to 0, and ``logarithms`` compares log1p values."""

    clamped: bool = False
    logarithms: bool = False


def fit_booster(
    dataset: BinnedDataset,
    settings: BoostingSettings,
    error_scale: ErrorScale = ErrorScale(),
) -> Booster:
    """Fit a booster to a binned ``dataset``, validating on its held-out rows.

    Rounds are evaluated by RMSE on ``error_scale``. With early stopping, only the trees up to the best round are kept.

    Running predictions are cached alongside the rows, so each tree scores each row once. A checkpoint every few
    rounds replaces the previous one and limits the recomputation needed after a partition is lost.
    """
    booster, _ = _run_boosting(dataset, settings, error_scale, known=[])
    return booster


def evaluate_candidates(
    dataset: BinnedDataset, candidates: Sequence[BoostingSettings]
) -> list[Booster]:
    """Return the :func:`fit_booster` result for each candidate, omitting the trees because deep ones are large.

    The least constrained candidates are fitted first, so that stricter ones can reuse the top of their first trees.
    """
    reusable = {
        settings: []
        for settings in sorted(
            candidates, key=lambda c: (-c.max_depth, c.min_leaf_rows)
        )
    }
    fitted = {}
    for settings in list(reusable):
        booster, trees = _run_boosting(
            dataset, settings, ErrorScale(), reusable.pop(settings)
        )
        fitted[settings] = replace(booster, trees=None)
        reusable = {
            other: max(cached, _find_reusable_trees(trees, settings, other), key=len)
            for other, cached in reusable.items()
        }
    return [fitted[settings] for settings in candidates]


def _find_reusable_trees(
    trees: Sequence[np.ndarray], settings: BoostingSettings, other: BoostingSettings
) -> list[np.ndarray]:
    """Return the first trees for ``other`` that can be derived from the ``trees`` grown with ``settings``.

    The best split remains optimal under a larger minimum leaf size, provided it satisfies that minimum.
    """
    depth = max(settings.max_depth, other.max_depth)
    leaf_rows = min(settings.min_leaf_rows, other.min_leaf_rows)
    if replace(other, max_depth=depth, min_leaf_rows=leaf_rows) != settings:
        return []
    reusable = []
    for tree in trees:
        pruned = prune_to_depth(tree, other.max_depth)
        if pruned["rows"].min() < other.min_leaf_rows:
            break
        reusable.append(pruned)
        # Pruning changes the residuals for the next round, so later trees cannot be reused.
        if len(pruned) < len(tree):
            break
    return reusable


def _run_boosting(
    dataset: BinnedDataset,
    settings: BoostingSettings,
    error_scale: ErrorScale,
    known: Sequence[np.ndarray],
) -> tuple[Booster, list[np.ndarray]]:
    """Return a fitted booster and the trees from every round, reusing the ``known`` trees for the first rounds."""
    spark, blocks, edges, train_rows, valid_rows, base, abs_label_sum = dataset
    if not train_rows:
        return Booster(0.0, valid_rows=valid_rows), []

    trees: list[np.ndarray] = []
    curve: list[RoundError] = []
    rng = random.Random(settings.seed)
    abs_residual_sum = 2 * abs_label_sum
    split_params = (
        settings.max_depth,
        settings.min_leaf_rows,
        settings.feature_share,
        *edges.shape,
    )
    with ExitStack() as caches, ExitStack() as checkpoints:
        predictions = caches.enter_context(
            held(blocks.map(lambda block: (np.full(len(block[1]), base), None)))
        )
        for round_no in range(1, settings.max_rounds + 1):
            sample = _subsample_rows(
                blocks.zip(predictions),
                settings.row_share,
                rng.getrandbits(64),
                abs_residual_sum,
            )
            rule = SplitRule(*split_params, rng.getrandbits(64))
            trees.append(
                known[round_no - 1]
                if round_no <= len(known)
                else grow_tree(sample, rule)
            )
            updated = _add(
                blocks.zip(predictions),
                _sum_of(edges, trees[-1:], settings.learning_rate),
                *error_scale,
            )
            # Earlier predictions stay cached and checkpointed until this round's have been computed from them.
            with caches.pop_all() as stale:
                predictions = caches.enter_context(held(updated))
                if round_no % _ROUNDS_PER_CHECKPOINT == 0:
                    stale.enter_context(checkpoints.pop_all())
                    checkpoints.enter_context(checkpointed(spark, predictions))
                train_error, valid_error, abs_residual_sum = (
                    predictions.values().reduce(operator.add)
                )
            valid_error = math.sqrt(valid_error / valid_rows) if valid_rows else None
            curve.append(
                RoundError(round_no, math.sqrt(train_error / train_rows), valid_error)
            )
            log.info(
                "Boosting round %d: training error %s, validation error %s", *curve[-1]
            )
            if settings.patience and round_no - best_round(curve) >= settings.patience:
                break
    selected = trees[: best_round(curve)] if settings.patience else trees
    return (
        Booster(
            base,
            _sum_of(edges, selected, settings.learning_rate),
            tuple(curve),
            train_rows,
            valid_rows,
        ),
        trees,
    )


def _subsample_rows(
    scored: RDD, fraction: float, salt: int, abs_residual_sum: float
) -> RDD:
    """Return bins and residuals for a ``fraction`` of the training rows, sampled by salted row hash."""

    def sample_block(pair: tuple) -> tuple[np.ndarray, np.ndarray]:
        (bins, labels, row_hashes, held_out), (predictions, _) = pair
        row_idx = np.flatnonzero(
            ~held_out & (splitmix64(row_hashes, salt) >> 32 < int(fraction * 2**32))
        )
        return take_rows(bins, row_idx), quantize_for_exact_sum(
            (labels - predictions).take(row_idx), abs_residual_sum
        )

    return scored.map(sample_block)


def _add(scored: RDD, new_tree: TreeEnsemble, clamped: bool, logarithms: bool) -> RDD:
    """Return each block's predictions after adding ``new_tree``, along with its error totals.

    The totals are the sums of squared training errors, squared validation errors and absolute training residuals.
    """

    def update_predictions(pair: tuple) -> tuple[np.ndarray, np.ndarray]:
        (bins, labels, _, held_out), (previous, _) = pair
        predictions = previous + new_tree.predict(bins)
        eval_predictions = np.maximum(predictions, 0) if clamped else predictions
        sq_err = (
            np.log1p(eval_predictions) - np.log1p(labels)
            if logarithms
            else eval_predictions - labels
        ) ** 2
        abs_err = np.abs(labels - predictions)
        train = np.flatnonzero(~held_out)
        valid = np.flatnonzero(held_out)
        return predictions, np.array(
            [
                sq_err.take(train).sum(),
                sq_err.take(valid).sum(),
                abs_err.take(train).sum(),
            ]
        )

    return scored.map(update_predictions)


def _sum_of(
    edges: np.ndarray, trees: Sequence[np.ndarray], weight: float
) -> TreeEnsemble:
    """Combine ``trees`` into an ensemble in which each leaf predicts ``weight`` times its mean residual."""
    node_counts = [len(tree) for tree in trees]
    nodes = np.concatenate(trees)
    roots = np.cumsum(node_counts) - node_counts
    nodes["left"] += np.repeat(roots, node_counts)
    return TreeEnsemble(
        edges,
        TraversalTable.of(nodes),
        roots,
        weight * nodes["total"] / np.maximum(nodes["rows"], 1),
    )
