"""Detect and remove benchmark contamination in training texts.

The hashes of all benchmark windows (word n-grams) are broadcast. Each task hashes every window of its texts, looks
the hashes up, and verifies each candidate against the benchmark's words to rule out hash collisions. Texts are
shuffled only if the benchmark is too large for a single broadcast.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.llm.rows import (
    column,
    row_digest,
    lookup_by_digest,
    text_or_empty,
    unique_column_name,
)
from demandcast.llm.spans import remove_span_bytes
from demandcast.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    slice_by_bytes,
    expand_counts,
)

# ``runs`` holds the maximal spans of consecutive matched words, as word indices and byte offsets.
_HITS_SCHEMA = (
    "item_ids array<string>, runs array<struct<first:int,stop:int,start:int,end:int>>"
)
_SCAN_RESULT_SCHEMA = f"n_words long, {_HITS_SCHEMA}"

# A bitmap prefilter rejects most windows in one lookup. It has at least 2**_PREFILTER_BITS bits per hash.
_PREFILTER_BITS = 4


@dataclass(frozen=True)
class DecontaminationOptions:
    """Options for matching texts against a benchmark.

    Windows are ``window_words`` long. A text is contaminated if at least ``min_hit_percent`` of its words match.

    About ``max_broadcast_bytes`` of benchmark text are indexed and broadcast at once; the index is roughly six times
    that size. A larger benchmark is split into blocks, which costs one scan per block and gives the same result.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    max_broadcast_bytes: int = 32 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``n_words``, ``n_hit``, ``item_ids``, ``hit_spans`` and ``contaminated`` columns.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lower-cased. An item shorter than a window is treated as one window. A word counts as a hit
    if it falls within any matching window. ``item_ids`` lists the matched items as sorted strings, and ``hit_spans``
    holds the byte ranges of consecutive matched words.

    Null texts in either table are treated as empty. Null item ids become empty strings, and benchmark items are
    deduplicated. Each row is evaluated independently on its full text. An empty benchmark flags no rows.
    """
    result_col = unique_column_name(docs, "_findings")
    result = F.col(result_col)
    new_columns = {
        "n_words": result["n_words"],
        "n_hit": _count_hit_words(result),
        "item_ids": result["item_ids"],
        "hit_spans": F.transform(
            result["runs"], lambda run: run.dropFields("first", "stop")
        ),
        "contaminated": _is_contaminated(result, options),
    }
    return (
        _with_scan_results(docs, result_col, benchmark, options, text_col)
        .withColumns(new_columns)
        .drop(result_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Filter out the rows that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    result_col = unique_column_name(docs, "_findings")
    scanned = _with_scan_results(docs, result_col, benchmark, options, text_col)
    return scanned.filter(~_is_contaminated(F.col(result_col), options)).drop(
        result_col
    )


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Remove every span of matched words from each text. All rows are kept, and null texts stay null."""
    result_col = unique_column_name(docs, "_findings")
    cleaned_text = remove_span_bytes(column(text_col), F.col(result_col)["runs"]).cast(
        "string"
    )
    scanned = _with_scan_results(docs, result_col, benchmark, options, text_col)
    return scanned.withColumn(
        text_col, F.when(column(text_col).isNotNull(), cleaned_text)
    ).drop(result_col)


def _count_hit_words(result: Column) -> Column:
    return F.aggregate(
        result["runs"],
        F.lit(0).cast("long"),
        lambda total, run: total + run["stop"] - run["first"],
    )


def _is_contaminated(result: Column, options: DecontaminationOptions) -> Column:
    return (_count_hit_words(result) > 0) & (
        100 * _count_hit_words(result) >= options.min_hit_percent * result["n_words"]
    )


def _with_scan_results(
    docs: DataFrame,
    result_col: str,
    benchmark: DataFrame,
    options: DecontaminationOptions,
    text_col: str,
) -> DataFrame:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), text_or_empty("text").cast("binary").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.length("text") + F.octet_length("item_id"))).first()[0] or 0
    )
    n_blocks = max(math.ceil(total_bytes / options.max_broadcast_bytes), 1)

    def broadcast_index(block: int) -> Broadcast:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()
        return docs.sparkSession.sparkContext.broadcast(
            _build_index(block_items, options.window_words)
        )

    text_bytes = text_or_empty(text_col).cast("binary")
    null_hits = F.lit(None).cast(f"struct<{_HITS_SCHEMA}>")
    block_hits = []
    for block in range(n_blocks - 1):
        # Run each scan as a separate job and materialize only its hits, so a worker holds one block at a time.
        index = broadcast_index(block)
        scanned = docs.select(
            row_digest(text_col).alias("digest"),
            F.inline(F.array(_make_scan_udf(index)(text_bytes, null_hits))),
        )
        block_hits.append(materialize(scanned.filter("size(runs) > 0").distinct()))
        index.destroy()
    docs = (
        _with_hits(docs, result_col, block_hits, text_col)
        if block_hits
        else docs.withColumn(result_col, null_hits)
    )
    return docs.withColumn(
        result_col,
        _make_scan_udf(broadcast_index(n_blocks - 1))(text_bytes, F.col(result_col)),
    )


def _with_hits(
    docs: DataFrame, hits_col: str, block_hits: list[DataFrame], text_col: str
) -> DataFrame:
    """Merge the per-block hits and join them by text digest, salting on the full row to spread duplicate texts."""
    digest_col = unique_column_name(docs, "_digest")
    salt_col = unique_column_name(docs, "_salt")
    merged_hits = F.struct(
        *(
            F.flatten(F.collect_list(field)).alias(field)
            for field in ("item_ids", "runs")
        )
    )
    hits_by_digest = materialize(
        reduce(DataFrame.unionByName, block_hits)
        .groupBy("digest")
        .agg(merged_hits)
        .toDF(digest_col, hits_col)
    )
    keyed_docs = docs.withColumns(
        {digest_col: row_digest(text_col), salt_col: row_digest(*docs.columns)["low"]}
    )
    return lookup_by_digest(keyed_docs, hits_by_digest, [digest_col], salt_col).drop(
        digest_col, salt_col
    )


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash over ``width`` words, weighting each word hash by its position from the window's end."""
    prefix_sums = np.cumsum(np.concatenate([np.zeros(1, np.uint64), word_hashes]))
    second_order_sums = np.cumsum(prefix_sums)
    return (
        second_order_sums[width:]
        - second_order_sums[:-width]
        - np.uint64(width) * prefix_sums[:-width]
    ) * HASH_MULTIPLIER


def _build_index(items: pa.Table, window_words: int) -> dict:
    """Build an inverted index of the items' windows, stored as flat arrays sorted by ``hashes``.

    The text of window ``i`` is ``text[starts[i]:ends[i]]``, and ``owners[bounds[i]:bounds[i + 1]]`` holds the
    indices of its items. Adjacent duplicate windows share one entry.
    """
    tokens = TokenizedTexts(items["text"].to_pylist())
    word_counts = np.diff(tokens.firsts)
    item_indices, positions = expand_counts(
        np.where(word_counts, np.maximum(word_counts - window_words, 0) + 1, 0)
    )
    first_words = tokens.firsts[item_indices] + positions
    widths = np.minimum(word_counts, window_words)[item_indices]
    word_hashes = tokens.hashes()
    hashes = np.zeros(len(first_words), np.uint64)
    unique_widths = np.unique(widths).tolist()
    for width in unique_widths:
        hashes[widths == width] = _window_hashes(word_hashes, width)[
            first_words[widths == width]
        ]

    order = np.argsort(hashes, kind="stable")
    offsets = np.cumsum(np.append(0, tokens.ends - tokens.starts + 1)).astype(np.uint32)
    hashes = hashes[order]
    starts = offsets[first_words[order]]
    ends = offsets[(first_words + widths)[order]] - 1
    text = re.sub(rb"  +", b" ", tokens.data).strip()
    is_new = np.ones(len(hashes), bool)
    for i in np.flatnonzero(hashes[1:] == hashes[:-1]):
        is_new[i + 1] = text[starts[i] : ends[i]] != text[starts[i + 1] : ends[i + 1]]

    prefix_bits = len(hashes).bit_length() + _PREFILTER_BITS
    prefilter = np.zeros(2**prefix_bits, bool)
    shift = np.uint64(64 - prefix_bits)
    prefilter[hashes >> shift] = True
    return {
        "sieve": np.packbits(prefilter, bitorder="little"),
        "shift": shift,
        "widths": unique_widths,
        "hashes": hashes[is_new],
        "text": text,
        "starts": starts[is_new],
        "ends": ends[is_new],
        "bounds": np.flatnonzero(np.append(is_new, True)).astype(np.uint32),
        "owners": item_indices[order].astype(np.uint32),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _find_matches(
    tokens: TokenizedTexts, index: dict
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each verified match as (text index, first word, exclusive stop word, index entry).

    Word positions are relative to the matched text.
    """
    word_hashes = tokens.hashes()
    for width in index["widths"]:
        hashes = _window_hashes(word_hashes, width)
        bit_indices = (hashes >> index["shift"]).view(np.int64)
        starts = np.flatnonzero(
            index["sieve"][bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1
        )
        low, high = (
            np.searchsorted(index["hashes"], hashes[starts], side)
            for side in ("left", "right")
        )
        hit_indices, offsets = expand_counts(high - low)
        starts, entries = starts[hit_indices], low[hit_indices] + offsets
        text_indices = np.searchsorted(tokens.firsts, starts, "right") - 1
        in_bounds = starts + width <= tokens.firsts[text_indices + 1]
        candidates = (
            text_indices,
            starts,
            starts - tokens.firsts[text_indices],
            entries,
            index["starts"][entries],
            index["ends"][entries],
        )
        for text_idx, start, first, entry, byte_start, byte_end in zip(
            *(values[in_bounds].tolist() for values in candidates)
        ):
            if tokens.phrase(start, width) == index["text"][byte_start:byte_end]:
                yield text_idx, first, first + width, entry


def _item_ids(entries: set[int], index: dict) -> list[str]:
    """Return the ids of the benchmark items that contain any of the given index entries."""
    entry_array = np.fromiter(entries, np.int64)
    low, high = (
        index["bounds"][entry_array + side].astype(np.int64) for side in (0, 1)
    )
    entry_indices, offsets = expand_counts(high - low)
    return (
        index["item_ids"]
        .take(np.unique(index["owners"][low[entry_indices] + offsets]))
        .to_pylist()
    )


def _scan_texts(
    texts: list[bytes], prior_hits: list[dict | None], index: dict
) -> list[dict]:
    """Scan texts against the index and merge the matches with ``prior_hits`` from earlier benchmark blocks."""
    tokens = TokenizedTexts(texts)
    results = [
        {"n_words": count, "item_ids": [], "runs": []}
        for count in np.diff(tokens.firsts).tolist()
    ]
    ranges = defaultdict(list)
    entries = defaultdict(set)
    item_ids = defaultdict(set)
    for text_idx, prior in enumerate(prior_hits):
        if prior:
            ranges[text_idx] += [(run["first"], run["stop"]) for run in prior["runs"]]
            item_ids[text_idx].update(prior["item_ids"])
    for text_idx, first, stop, entry in _find_matches(tokens, index):
        ranges[text_idx].append((first, stop))
        entries[text_idx].add(entry)
    for text_idx, hit_ranges in ranges.items():
        word_offset = tokens.firsts[text_idx]
        byte_offset = tokens.origins[text_idx]
        runs: list[dict] = []
        for first, stop in sorted(hit_ranges):
            if not runs or first > runs[-1]["stop"]:
                runs.append(
                    {
                        "first": first,
                        "stop": first,
                        "start": tokens.starts[word_offset + first] - byte_offset,
                    }
                )
            if stop > runs[-1]["stop"]:
                runs[-1].update(
                    stop=stop, end=tokens.ends[word_offset + stop - 1] - byte_offset
                )
        results[text_idx].update(
            runs=runs,
            item_ids=sorted(
                item_ids[text_idx].union(_item_ids(entries[text_idx], index))
            ),
        )
    return results


def _make_scan_udf(index: Broadcast) -> Callable[[Column, Column], Column]:
    @F.arrow_udf(_SCAN_RESULT_SCHEMA)
    def scan_windows(texts: pa.Array, prior_hits: pa.Array) -> pa.Array:
        batch_results = (
            _scan_texts(
                texts[batch].to_pylist(), prior_hits[batch].to_pylist(), index.value
            )
            for batch in slice_by_bytes(texts)
        )
        result_type = pa.struct([pa.field("n_words", pa.int64()), *prior_hits.type])
        return pa.array(
            [result for results in batch_results for result in results], result_type
        )

    return scan_windows
