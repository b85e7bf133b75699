"""Detect near-duplicates using SimHash, a byte-position inverted index and count filtering.

Two 64-bit fingerprints within Hamming distance k match in at least 8 - k byte positions. The index is therefore
keyed by (position, byte). Pairs that share at least 8 - k posting lists become candidates and are verified by
their exact Hamming distance.

There are only 2,048 posting lists, so a single corpus-wide index would produce a quadratic number of pairs.
The index is instead partitioned into buckets called cells. At least half of a pair's matching bytes, rounded up,
fall in one half of the fingerprint, and a cell holds the fingerprints that match at that many fixed positions
of one half. For k = 3, each fingerprint belongs to eight cells, each keyed by three bytes. Spark distributes the
cells across tasks, and each cell is indexed on its remaining byte positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.llm.components import connected_components
from demandcast.llm.rows import column, join_by_row_key, row_key, text_or_empty
from demandcast.llm.words import expand_counts, slice_by_budget
from demandcast.operators.skew import lookup_join

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**16
_PAIR_COUNTS_PER_BATCH = 2**20
_POSTINGS_PER_BATCH = 2**16


@dataclass(frozen=True)
class SimHashOptions:
    """SimHash settings: words per shingle (``shingle_words``) and maximum Hamming distance (``max_distance``).

    An oversized cell is split into blocks of about ``block_size`` fingerprints, and each pair of blocks is indexed
    independently. This does not affect the results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    block_size: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= 6:
            raise ValueError(
                "max_distance must be from 0 to 6, so that linked fingerprints share two bytes."
            )

    @property
    def min_equal_bytes(self) -> int:
        """The number of bytes that near-duplicate fingerprints are guaranteed to share."""
        return 8 - self.max_distance

    @property
    def cell_positions(self) -> list[tuple[int, ...]]:
        """The byte positions that form the key for each kind of cell."""
        size = (self.min_equal_bytes + 1) // 2
        return [*combinations(range(4), size), *combinations(range(4, 8), size)]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of ``text`` as a bigint. Each bit is a strict majority vote over the XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than ``shingle_words``
    words forms a single shingle. Null or blank text returns 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(data.as_py() or b"", shingle_words) for data in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in its connected component).

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Null IDs
    are ignored when choosing ``component_id``, which is null only if every ID in the group is null. Empty input
    gives empty output.
    """
    groups = _assign_groups(docs, options, id_col, text_col)
    return groups.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    The row with the smallest ID is kept, with nulls sorted last. Ties are broken by the row digest.
    """
    canonical_keys = (
        _assign_groups(docs, options, id_col, text_col).select("leader.key").distinct()
    )
    return join_by_row_key(docs, id_col, canonical_keys)


def link_fingerprints(
    fingerprints: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of near-duplicate pairs. Each task reduces its pairs
    to star graphs, so a dense group produces few edges per member.
    """
    masks = [
        _to_signed_int64(sum(0xFF << 8 * position for position in positions))
        for positions in options.cell_positions
    ]
    cells = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in masks)
    )
    postings = fingerprints.select(
        "fingerprint", F.posexplode(cells).alias("kind", "cell")
    )

    block_counts = postings.groupBy("kind", "cell").agg(
        F.ceil(F.count("*") / options.block_size).alias("blocks")
    )
    postings = lookup_join(
        postings,
        materialize(block_counts.filter("blocks > 2")),
        ["kind", "cell"],
        "fingerprint",
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other_block_ids = F.array_remove(
        F.sequence(F.lit(0), F.col("blocks") - 1), block_id
    )
    block_pair_ids = F.transform(
        other_block_ids,
        lambda other: F.least(block_id, other) * F.col("blocks")
        + F.greatest(block_id, other),
    )
    candidate_groups = (
        postings.withColumn("meeting", F.explode_outer(block_pair_ids))
        .groupBy("kind", "cell", "meeting")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    return candidate_groups.select("kind", "members").mapInArrow(
        partial(_link_cells, options=options), "a long, b long"
    )


def _assign_groups(
    docs: DataFrame, options: SimHashOptions, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ID and fingerprint, with the ID and key of its group's canonical row in ``leader``."""
    hashed_docs = materialize(
        docs.select(
            column(id_col).alias("doc_id"),
            row_key(id_col, *docs.columns).alias("key"),
            fingerprint(text_or_empty(text_col), options.shingle_words).alias(
                "fingerprint"
            ),
        )
    )
    row_ref = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key")
    fingerprint_groups = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(row_ref).alias("leader"), F.count("*").alias("size")
        )
    )
    roots = connected_components(
        link_fingerprints(fingerprint_groups, options)
    ).withColumnRenamed("node", "fingerprint")
    duplicate_groups = materialize(
        fingerprint_groups.join(roots, "fingerprint", "left")
        .filter("size > 1 OR root IS NOT NULL")
        .select(
            "fingerprint", "leader", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    canonical_by_root = materialize(
        duplicate_groups.groupBy("root").agg(F.min("leader").alias("leader"))
    )
    assignments = materialize(
        lookup_join(
            duplicate_groups.drop("leader"), canonical_by_root, ["root"], "fingerprint"
        ).drop("root")
    )
    return lookup_join(hashed_docs, assignments, ["fingerprint"], "key").withColumn(
        "leader", F.coalesce("leader", row_ref)
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], options: SimHashOptions
) -> Iterator[pa.RecordBatch]:
    free_positions = np.array(
        [sorted(set(range(8)) - set(positions)) for positions in options.cell_positions]
    )
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for chunk in slice_by_budget(sizes, _POSTINGS_PER_BATCH):
            fingerprints = batch["members"][chunk].flatten().to_numpy()
            cell_ids, _ = expand_counts(sizes[chunk])
            free_bytes = (
                fingerprints[:, None]
                >> 8 * free_positions[batch["kind"][chunk].to_numpy()[cell_ids]]
            ) & 0xFF
            unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(unique_fingerprints))
            for left, right, match_counts in _count_cooccurrences(cell_ids, free_bytes):
                is_candidate = (
                    match_counts + 8 - free_bytes.shape[1] >= options.min_equal_bytes
                )
                left = left[is_candidate]
                right = right[is_candidate]
                is_match = (
                    np.bitwise_count(
                        (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                    )
                    <= options.max_distance
                )
                roots = _merge_components(
                    roots, node_ids[left[is_match]], node_ids[right[is_match]]
                )
            is_non_root = unique_fingerprints[roots] != unique_fingerprints
            yield pa.record_batch(
                {
                    "a": unique_fingerprints[is_non_root],
                    "b": unique_fingerprints[roots[is_non_root]],
                }
            )


def _count_cooccurrences(
    cell_ids: np.ndarray, free_bytes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row pairs that share a (cell, position, byte) posting list, with the number of lists they share."""
    n_rows, n_positions = free_bytes.shape
    posting_keys = (
        (cell_ids[:, None] * n_positions + np.arange(n_positions)) << 8 | free_bytes
    ).ravel()
    sort_order = np.argsort(posting_keys, kind="stable")
    ranks = np.argsort(sort_order)
    n_following = (
        np.searchsorted(posting_keys[sort_order], posting_keys, "right") - ranks - 1
    )
    for chunk in slice_by_budget(
        n_following.reshape(n_rows, n_positions).sum(axis=1), _PAIR_COUNTS_PER_BATCH
    ):
        probes = np.arange(chunk.start * n_positions, chunk.stop * n_positions)
        probe_idx, offsets = expand_counts(n_following[probes])
        matched_rows = sort_order[ranks[probes][probe_idx] + 1 + offsets] // n_positions
        pairs, match_counts = np.unique(
            probes[probe_idx] // n_positions * n_rows + matched_rows, return_counts=True
        )
        yield *np.divmod(pairs, n_rows), match_counts


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of ``left[i]`` and ``right[i]`` and return each node's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
