"""Compute all lag features in a single pass over a partition sorted by client-product pair and week.

Window functions would scan and copy each pair's rows once per frame. Here, sums still accumulate in row order from
the start of their cell (one pair in one week) or pair, so features do not depend on batch boundaries.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FREQUENCY = "product_client_pairs_freq"
COPIES = "copies"
PRIOR_COUNT = "prior_count"
LOG_DEMAND = "_log_demand"

# Cumulative sums are vectorized across pairs with up to this many rows. Longer pairs are summed one at a time.
_SHORT_PAIR_ROWS = 24


class Sweep(NamedTuple):
    """Computes ``columns`` for rows flagged ``is_target``, or only for the first row of each cell if ``by_cell``.

    Each is an input column or a feature with lags at ``offsets``. ``log_scale`` requires the ``LOG_DEMAND`` column;
    otherwise lags are medians, and rows must be sorted by demand within each cell.
    """

    columns: list[str]
    offsets: range
    log_scale: bool
    by_cell: bool

    def over(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Process a partition's batches, keeping only one batch and the rest of its first pair in memory."""
        for batch in _rebatch_by_pair(batches):
            is_pair_start = _is_pair_start(batch)
            is_cell_start = is_pair_start | _changes(batch["week"])
            cell_ids = is_cell_start.cumsum() - 1
            with np.errstate(invalid="ignore", over="ignore"):
                features = self._features(
                    batch, cell_ids, np.flatnonzero(is_cell_start), is_pair_start
                )
            is_target = _fill_null_to_numpy(batch["is_target"], False)
            row_idx = np.flatnonzero(
                is_target & is_cell_start if self.by_cell else is_target
            )
            cell_idx = cell_ids[row_idx]
            arrays = [
                features[col][cell_idx] if col in features else batch[col].take(row_idx)
                for col in self.columns
            ]
            yield pa.record_batch(arrays, self.columns)

    def _features(
        self,
        batch: pa.RecordBatch,
        cell_ids: np.ndarray,
        starts: np.ndarray,
        is_pair_start: np.ndarray,
    ) -> dict:
        """Compute per-cell features. ``cell_ids`` maps rows to cells; ``starts`` indexes each cell's first row."""
        weights = (
            _fill_null_to_numpy(batch[COPIES], 0).astype(np.int64)
            if COPIES in batch.schema.names
            else np.int64(1)
        )
        demand = batch[LOG_DEMAND if self.log_scale else "demand"].cast(pa.float64())
        values = _fill_null_to_numpy(demand, 0.0)
        counts = weights * np.asarray(demand.is_valid())
        cell_sums = np.bincount(cell_ids, weights * values)
        cell_counts = np.add.reduceat(counts, starts)
        prefix_counts = cell_counts.cumsum() - cell_counts
        if self.log_scale:
            cell_demand = cell_sums / np.maximum(cell_counts, 1)
        else:
            median_weights = _median_weight(
                counts,
                counts.cumsum() - prefix_counts[cell_ids],
                cell_counts[cell_ids] / 2,
            )
            cell_demand = np.bincount(
                cell_ids, median_weights * np.where(median_weights > 0, values, 0)
            )

        pair_ids = is_pair_start[starts].cumsum() - 1
        weeks = _fill_null_to_numpy(batch["week"].cast(pa.float64()), -np.inf)[starts]
        lags = np.zeros((self.offsets.stop, len(starts)))
        cutoff_idx = np.arange(len(starts))
        for shift in range(1, self.offsets.stop):
            week_gaps = weeks[shift:] - weeks[:-shift]
            source_idx = np.flatnonzero(
                (pair_ids[shift:] == pair_ids[:-shift])
                & (week_gaps < self.offsets.stop)
            )
            lags[week_gaps[source_idx].astype(np.intp), source_idx + shift] = (
                cell_demand[source_idx]
            )
            cutoff_idx[source_idx + shift] -= week_gaps[source_idx] < self.offsets.start

        if self.by_cell:
            prefix_sums = _exclusive_cumsum_by_pair(cell_sums, is_pair_start[starts])
        else:
            prefix_sums = _exclusive_cumsum_by_pair(weights * values, is_pair_start)[
                starts
            ]
        prior_sums = prefix_sums[cutoff_idx]
        prior_counts = (
            prefix_counts[cutoff_idx] - prefix_counts[is_pair_start[starts]][pair_ids]
        )
        # Match window semantics: rows with a null week sort first and use their own cell as history.
        null_week_idx = np.flatnonzero(np.isinf(weeks))
        lags[:, null_week_idx] = cell_demand[null_week_idx]
        prior_sums[null_week_idx], prior_counts[null_week_idx] = (
            cell_sums[null_week_idx],
            cell_counts[null_week_idx],
        )
        return {
            **{f"lag{lag}": lags[lag] for lag in self.offsets},
            "sum_of_lag_features": sum(lags[lag] for lag in self.offsets),
            "sum_of_prior_demand": prior_sums,
            "mean_of_prior_demand": prior_sums / np.maximum(prior_counts, 1),
            PRIOR_COUNT: prior_counts,
            FREQUENCY: np.add.reduceat(
                weights * _fill_null_to_numpy(batch["is_target"], False), starts
            ),
        }


def _rebatch_by_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no pair is split across batches."""

    def concat_batches(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = zip(*(chunk.columns for chunk in chunks), strict=True)
        return pa.record_batch(
            [pa.concat_arrays(arrays) for arrays in columns], chunks[0].schema.names
        )

    buffer = []
    for batch in filter(len, batches):
        if last_pair_start := np.flatnonzero(_is_pair_start(batch))[-1]:
            yield concat_batches([*buffer, batch.slice(0, last_pair_start)])
            buffer = []
        buffer.append(batch.slice(last_pair_start))
    if buffer:
        yield concat_batches(buffer)


def _fill_null_to_numpy(column: pa.Array, fill_value: object) -> np.ndarray:
    return np.asarray(column.fill_null(fill_value))


def _changes(column: pa.Array) -> np.ndarray:
    """Return a mask of values that differ from the previous one, using null-safe comparison."""
    curr, prev = column[1:], column[:-1]
    return np.append(
        True,
        pc.coalesce(pc.not_equal(curr, prev), pc.xor(curr.is_null(), prev.is_null())),
    )


def _is_pair_start(batch: pa.RecordBatch) -> np.ndarray:
    return _changes(batch["client_id"]) | _changes(batch["product_id"])


def _median_weight(
    counts: np.ndarray, cum_counts: np.ndarray, mid: np.ndarray
) -> np.ndarray:
    """Return each row's weight in its cell's median: 0.5 for the lower middle value plus 0.5 for the upper."""
    preceding = cum_counts - counts
    return 0.5 * ((preceding < mid) & (mid <= cum_counts)) + 0.5 * (
        (preceding <= mid) & (mid < cum_counts)
    )


def _exclusive_cumsum_by_pair(
    values: np.ndarray, is_pair_start: np.ndarray
) -> np.ndarray:
    """Return the cumulative sum within each pair, excluding the current value."""
    totals = np.where(is_pair_start, 0.0, np.roll(values, 1))
    starts = np.flatnonzero(is_pair_start)
    ends = np.append(starts[1:], len(values))
    is_long = ends - starts > _SHORT_PAIR_ROWS
    for start, end in zip(
        starts[is_long].tolist(), ends[is_long].tolist(), strict=True
    ):
        totals[start:end] = totals[start:end].cumsum()
    idx = starts[~is_long]
    has_next = np.append(~is_pair_start[1:], False)
    while len(idx := idx[has_next[idx]] + 1):
        totals[idx] += totals[idx - 1]
    return totals
