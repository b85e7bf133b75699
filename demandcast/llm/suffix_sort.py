"""Per-task steps of suffix-array deduplication: selecting suffixes, sorting them and comparing adjacent ones.

A *window* is any substring of the minimum repeat length. Its *anchor* is the position whose next bytes have the
lowest hash, among those with at least ``lead`` bytes remaining in the window (a minimizer; Roberts et al.,
Bioinformatics 2004). Equal windows have their anchors at the same offset, so only the suffixes that start at
anchors need sorting. A *piece* is the text covered by all consecutive windows that share an anchor.
"""

from __future__ import annotations

import numpy as np

from demandcast.llm.words import HASH_MULTIPLIER, sliding_uint64_view

_BYTE_STEPS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def split_anchored_pieces(
    data: bytes, sizes: np.ndarray, window: int, lead: int
) -> tuple[np.ndarray, ...]:
    """Split the texts concatenated in ``data`` into pieces. Each text must be at least ``window`` bytes long.

    Returns each piece's text index, and its start, anchor and end offsets in ``data``.
    """
    prefix_mask = np.uint64(2 ** (8 * min(lead, 8)) - 1)
    ranks = (sliding_uint64_view(data + bytes(7)) & prefix_mask) * HASH_MULTIPLIER
    ranks &= np.uint64(0xFFFFFFFF00000000)
    ranks |= np.arange(len(data), dtype=np.uint64)
    num_compared = 1
    num_candidates = window - lead + 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        num_compared = num_compared + step

    ends = np.cumsum(sizes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(ranks)] = ranks[1:] != ranks[:-1]
    is_boundary[0] = is_boundary[ends] = is_boundary[ends - window + 1] = True
    bounds = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(ends, bounds[:-1], "right")
    in_text = bounds[:-1] + window <= ends[text_indices]
    starts = bounds[:-1][in_text]
    return (
        text_indices[in_text],
        starts,
        ranks[starts].astype(np.uint32).astype(np.int64),
        bounds[1:][in_text] + window - 1,
    )


def multikey_quicksort(
    tokens: np.ndarray, starts: np.ndarray, depth_limit: int
) -> np.ndarray:
    """Argsort the suffixes at ``starts`` by their first ``depth_limit`` bytes (Bentley and Sedgewick, 1997).

    ``tokens[i]`` is the eight bytes at offset ``i``, big-endian. Each unsorted range is partitioned three ways around
    a random pivot's token, and only the equal partition advances to the next token. Each iteration is vectorized
    over all ranges.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    positions = np.arange(len(starts))
    sizes = np.array([len(starts)])
    depths = np.array([0])
    while len(positions):
        suffixes = order[positions]
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        keys = tokens[starts[suffixes] + depths[range_ids]].astype(np.uint64)
        pivots = keys[np.cumsum(sizes) - 1 - rng.integers(sizes)][range_ids]
        partition_ids = 3 * range_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = suffixes[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        depths = np.add.outer(depths, (0, 8, 0)).ravel()
        is_unsorted = (sizes > 1) & (depths < depth_limit)
        positions = positions[np.repeat(is_unsorted, sizes)]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
    return order


def common_prefix_lengths(
    tokens: np.ndarray, starts: np.ndarray, depth_limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, exact up to ``depth_limit``."""
    lcp = np.zeros(len(starts), np.int64)
    matching = np.arange(1, len(starts))
    for depth in range(0, depth_limit, 8):
        difference = (
            tokens[starts[matching] + depth] ^ tokens[starts[matching - 1] + depth]
        )
        lcp[matching] += 8 - np.searchsorted(_BYTE_STEPS, difference, "right")
        matching = matching[difference == 0]
    return lcp


def find_repeated_ranges(
    data: bytes, sizes: np.ndarray, anchors: np.ndarray, window: int, lead: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of pieces that share a window with another, and the repeat's start and end within each.

    Two windows that start ``lookback`` bytes before their anchors are equal if their suffixes match for the rest of
    the window and the reversed texts match for ``lookback`` bytes. In each of the two sort orders, suffixes that
    match to a given length form a contiguous run.
    """
    padding = bytes(window + 16)
    padded = padding + data + padding
    starts = len(padding) + np.cumsum(sizes) - sizes + anchors

    forward_tokens = sliding_uint64_view(padded, ">")
    piece_indices = multikey_quicksort(forward_tokens, starts, window)
    forward_lcp = common_prefix_lengths(forward_tokens, starts[piece_indices], window)
    is_candidate = (forward_lcp >= lead) | (np.roll(forward_lcp, -1) >= lead)
    piece_indices = piece_indices[is_candidate]
    forward_lcp = forward_lcp[is_candidate]

    reverse_tokens = sliding_uint64_view(padded[::-1], ">")
    reverse_starts = len(padded) - starts[piece_indices]
    reverse_order = multikey_quicksort(reverse_tokens, reverse_starts, window - lead)
    reverse_lcp = common_prefix_lengths(
        reverse_tokens, reverse_starts[reverse_order], window - lead
    )
    reverse_ranks = np.argsort(reverse_order)

    anchors = anchors[piece_indices]
    sizes = sizes[piece_indices]
    min_start = np.full(len(piece_indices), -1)
    max_start = np.full(len(piece_indices), -1)
    for lookback in range(window - lead + 1):
        offsets = anchors - lookback
        in_bounds = np.flatnonzero((offsets >= 0) & (offsets + window <= sizes))
        forward_runs = np.cumsum(forward_lcp < window - lookback)[in_bounds]
        reverse_runs = np.cumsum(reverse_lcp < lookback)[reverse_ranks[in_bounds]]
        _, group_ids, counts = np.unique(
            forward_runs << 32 | reverse_runs, return_inverse=True, return_counts=True
        )
        repeated = in_bounds[counts[group_ids] > 1]
        min_start[repeated], max_start[repeated] = offsets[repeated], np.maximum(
            max_start[repeated], offsets[repeated]
        )
    has_repeat = max_start >= 0
    return (
        piece_indices[has_repeat],
        min_start[has_repeat],
        max_start[has_repeat] + window,
    )
