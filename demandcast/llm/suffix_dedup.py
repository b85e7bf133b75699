"""Exact substring deduplication of a corpus, using a distributed suffix sort.

1. Split texts into pieces, each with one suffix to sort (see :mod:`demandcast.llm.suffix_sort`).
2. Range-partition the suffixes by their first ``lead`` bytes, using sampled splitters. Ties are broken by a hash of
   the position, so frequent passages do not skew the buckets.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes byte by byte.
4. Suffixes with the same prefix as a splitter may have matches across that boundary. Each bucket emits one copy of
   every such piece, and this small remainder is reprocessed with a longer prefix. Once the prefix is a full window,
   a bucket emits at most its first and last string, and those are compared directly.

Hashes are only used for anchor selection and partitioning, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.llm.rows import attach, column, row_key, unique_column_name
from demandcast.llm.spans import SPANS_TYPE, merge_spans, remove_span_text
from demandcast.llm.suffix_sort import split_anchored_pieces, find_repeated_ranges
from demandcast.llm.words import HASH_MULTIPLIER, slice_by_bytes
from demandcast.operators.ordering import add_row_numbers

# Piece header: the document key, the byte range in that document, and the anchor offset within the piece.
_HEADER_DTYPE = np.dtype(
    [("id", "i8"), ("digest", "i8"), ("start", "i4"), ("end", "i4"), ("anchor", "i4")]
)

# A byte range of a document: a confirmed repeat if ``data`` is null, otherwise pending comparison.
_RANGE_SCHEMA = "id long, digest long, start int, end int, data binary"
_PAYLOAD_SCHEMA = "bucket int, heads binary, data binary"

_CHUNK_BYTES = 2**18
_PIECES_PER_BATCH = 2**16
_SAMPLES_PER_BUCKET = 64


@dataclass(frozen=True)
class RepeatOptions:
    """Options for finding repeated substrings of at least ``min_bytes`` bytes.

    A bucket holds about ``bucket_suffixes`` suffixes, at roughly 1.5 kB of memory each. There is one suffix per
    85 bytes of text. ``max_buckets`` caps the number of broadcast splitters; beyond it, buckets grow instead.
    """

    min_bytes: int = 200
    bucket_suffixes: int = 2**16
    max_buckets: int = 2**19

    @property
    def leads(self) -> list[int]:
        """The prefix length used to partition suffixes in each pass. Longer prefixes require more suffixes."""
        return sorted(
            {math.ceil(self.min_bytes * percent / 100) for percent in (16, 80, 96, 100)}
        )


def find_repeats(
    docs: DataFrame,
    options: RepeatOptions = RepeatOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``repeats`` column with the maximal byte ranges covered by repeated substrings of ``min_bytes`` bytes.

    Texts are compared as UTF-8 bytes. A substring never spans documents, but may repeat within one, even overlapping
    itself. All occurrences are marked, so no tie-breaking is needed. Null, empty and short texts have no repeats.
    Duplicate rows match each other regardless of their ids, including null ids. Empty input gives empty output.

    ``docs`` is scanned three times and task retries must see the same row order, so pass a materialized table.
    """
    return _with_repeats(docs, "repeats", options, id_col, text_col)


def remove_repeats(
    docs: DataFrame,
    options: RepeatOptions = RepeatOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the ranges found by :func:`find_repeats`, preserving partially covered characters and null texts."""
    repeats_col = unique_column_name(docs, "_repeats")
    deduped_text = F.when(
        column(text_col).isNotNull(),
        remove_span_text(column(text_col), F.col(repeats_col)),
    )
    return (
        _with_repeats(docs, repeats_col, options, id_col, text_col)
        .withColumn(text_col, deduped_text)
        .drop(repeats_col)
    )


def _with_repeats(
    docs: DataFrame, output_col: str, options: RepeatOptions, id_col: str, text_col: str
) -> DataFrame:
    key = row_key(id_col, text_col)
    window = options.min_bytes
    texts = docs.select(key.alias("key"), column(text_col).cast("binary").alias("data"))
    chunk_starts = F.explode(
        F.sequence(F.lit(0), F.length("data") - window, F.lit(_CHUNK_BYTES))
    )
    pending = (
        texts.where(F.length("data") >= window)
        .select("key.*", "data", chunk_starts.alias("start"))
        .withColumn(
            "data", F.substring("data", F.col("start") + 1, _CHUNK_BYTES + window - 1)
        )
    )
    repeat_dfs = []
    for lead in options.leads:
        splitters = _sample_splitters(pending, options, lead)
        ranges = materialize(_sort_buckets(pending, splitters, window, lead))
        repeat_dfs.append(ranges.where("data IS NULL"))
        pending = ranges.where("data IS NOT NULL")
        if not len(splitters):
            break
    else:
        boundary_counts = pending.withColumn(
            "buckets", F.count("*").over(Window.partitionBy("data"))
        )
        repeat_dfs.append(boundary_counts.where("buckets > 1").drop("buckets"))

    spans = reduce(DataFrame.unionByName, repeat_dfs).select(
        F.struct("id", "digest").alias("key"), "start", "end"
    )
    annotated = attach(
        docs, key, merge_spans(spans).withColumnRenamed("spans", output_col)
    )
    return annotated.withColumn(
        output_col, F.coalesce(output_col, F.array().cast(SPANS_TYPE))
    )


def _sample_splitters(
    ranges: DataFrame, options: RepeatOptions, lead: int
) -> np.ndarray:
    """Return the sort keys that separate adjacent buckets, chosen from a sample that is sorted in Spark."""
    sample_interval = max(options.bucket_suffixes // _SAMPLES_PER_BUCKET, 1)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for headers, texts, _ in _deduplicate_pieces(batches, options.min_bytes, lead):
            is_sampled = (_position_hashes(headers) >> np.uint64(16)) % np.uint64(
                sample_interval
            ) == 0
            keys = _sort_keys(headers[is_sampled], texts[is_sampled], lead)
            yield pa.record_batch(
                {"key": pa.array(keys.view(f"V{keys.itemsize}").tolist(), pa.binary())}
            )

    keys = materialize(ranges.mapInArrow(sample_keys, "key binary"))
    sample_size = keys.count()
    num_buckets = min(
        math.ceil(sample_size * sample_interval / options.bucket_suffixes),
        options.max_buckets,
    )
    splitter_rows = []
    if num_buckets > 1:
        stride = math.ceil(sample_size / num_buckets)
        splitter_rows = (
            add_row_numbers(keys, ["key"])
            .where(f"row_no % {stride} = 0 AND row_no < {sample_size}")
            .collect()
        )
    return np.sort(np.array([row.key for row in splitter_rows], f"S{lead + 8}"))


def _sort_buckets(
    ranges: DataFrame, splitters: np.ndarray, window: int, lead: int
) -> DataFrame:
    task_kwargs = {
        "splitters": ranges.sparkSession.sparkContext.broadcast(splitters),
        "window": window,
        "lead": lead,
    }
    payloads = ranges.mapInArrow(
        partial(_partition_into_buckets, **task_kwargs), _PAYLOAD_SCHEMA
    )
    buckets = payloads.repartitionById(len(splitters) + 1, "bucket")
    return buckets.mapInArrow(
        partial(_find_bucket_repeats, **task_kwargs), _RANGE_SCHEMA
    )


def _iter_pieces(
    batches: Iterator[pa.RecordBatch], window: int, lead: int
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["data"], _CHUNK_BYTES):
            texts = batch["data"][chunk].to_pylist()
            data, sizes = b"".join(texts), np.array([len(text) for text in texts])
            text_indices, starts, anchors, ends = split_anchored_pieces(
                data, sizes, window, lead
            )
            offsets = (batch["start"][chunk].to_numpy() - (np.cumsum(sizes) - sizes))[
                text_indices
            ]
            keys = [
                batch[name][chunk].to_numpy()[text_indices] for name in ("id", "digest")
            ]
            headers = np.rec.fromarrays(
                [*keys, starts + offsets, ends + offsets, anchors - starts],
                _HEADER_DTYPE,
            )
            yield headers, [
                data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]


def _deduplicate_pieces(
    batches: Iterator[pa.RecordBatch], window: int, lead: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Deduplicate map-side, yielding the distinct pieces' headers and texts, and the headers of all duplicates."""
    headers, texts = [], []
    for chunk_headers, chunk_texts in _iter_pieces(batches, window, lead):
        headers.append(chunk_headers)
        texts += chunk_texts
        if len(texts) >= _PIECES_PER_BATCH:
            yield _combine_duplicates(np.concatenate(headers), texts)
            headers, texts = [], []
    if texts:
        yield _combine_duplicates(np.concatenate(headers), texts)


def _combine_duplicates(
    headers: np.ndarray, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, distinct_texts = pd.factorize(np.array(texts, object))
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    return headers[first_indices], distinct_texts, headers[counts[codes] > 1]


def _merge_overlapping(headers: np.ndarray) -> np.ndarray:
    """Merge each header into the previous one if it starts within that range of the same document."""
    previous, current = headers[:-1], headers[1:]
    same_document = (previous["id"] == current["id"]) & (
        previous["digest"] == current["digest"]
    )
    overlaps = (
        same_document
        & (previous["start"] <= current["start"])
        & (current["start"] <= previous["end"])
    )
    group_starts = np.flatnonzero(np.concatenate([[len(headers) > 0], ~overlaps]))
    merged = headers[group_starts]
    merged["end"] = np.maximum.reduceat(headers["end"], group_starts)
    return merged


def _position_hashes(headers: np.ndarray) -> np.ndarray:
    return (headers["digest"] + headers["start"]).astype(np.uint64) * HASH_MULTIPLIER


def _sort_keys(headers: np.ndarray, texts: np.ndarray, lead: int) -> np.ndarray:
    keys = np.empty(len(headers), [("lead", f"S{lead}"), ("tie", ">u8")])
    keys["lead"] = [
        text[anchor : anchor + lead]
        for text, anchor in zip(texts, headers["anchor"].tolist())
    ]
    keys["tie"] = _position_hashes(headers)
    return keys.view(f"S{lead + 8}")


def _partition_into_buckets(
    batches: Iterator[pa.RecordBatch], splitters: Broadcast, window: int, lead: int
) -> Iterator[pa.RecordBatch]:
    """Pack pieces into compressed per-bucket payloads. Confirmed repeats need no text and can go to any bucket."""
    compressor = zstandard.ZstdCompressor()
    schema = pa.schema(
        {"bucket": pa.int32(), "heads": pa.binary(), "data": pa.binary()}
    )
    for headers, texts, duplicates in _deduplicate_pieces(batches, window, lead):
        buckets = np.searchsorted(splitters.value, _sort_keys(headers, texts, lead))
        order = np.argsort(buckets, kind="stable")
        payloads = [
            (
                buckets[indices[0]],
                headers[indices].tobytes(),
                compressor.compress(b"".join(texts[indices])),
            )
            for indices in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
        ]
        if len(duplicates):
            # Duplicate rows share a key, so each range is sent once regardless of how often the row occurs.
            repeats = np.unique(_merge_overlapping(duplicates))
            payloads.append(
                (
                    int(repeats["digest"].sum()) % (len(splitters.value) + 1),
                    repeats.tobytes(),
                    None,
                )
            )
        yield pa.record_batch(list(zip(*payloads)), schema)


def _find_bucket_repeats(
    batches: Iterator[pa.RecordBatch], splitters: Broadcast, window: int, lead: int
) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's repeated ranges, then its distinct boundary pieces, which may match in another bucket."""
    decompressor = zstandard.ZstdDecompressor()
    bucket, packed_headers, data = 0, bytearray(), bytearray()
    for batch in batches:
        for bucket, payload_headers, payload_data in zip(*batch.to_pydict().values()):
            if payload_data is None:
                yield _to_range_batch(np.frombuffer(payload_headers, _HEADER_DTYPE))
            else:
                packed_headers += payload_headers
                data += decompressor.decompress(payload_data)
    if not data:
        return
    headers = np.frombuffer(packed_headers, _HEADER_DTYPE)
    sizes = headers["end"] - headers["start"]

    piece_indices, start_offsets, end_offsets = find_repeated_ranges(
        data, sizes, headers["anchor"], window, lead
    )
    repeats = headers[piece_indices]
    repeats["start"], repeats["end"] = (
        repeats["start"] + start_offsets,
        repeats["start"] + end_offsets,
    )
    yield _to_range_batch(repeats)

    ends = np.cumsum(sizes)
    prefixes = np.ndarray(len(data) - lead + 1, f"S{lead}", data, strides=(1,))[
        ends - sizes + headers["anchor"]
    ]
    is_boundary = np.isin(
        prefixes, splitters.value[max(bucket - 1, 0) : bucket + 1].astype(f"S{lead}")
    )
    texts = [
        bytes(data[end - size : end])
        for end, size in zip(ends[is_boundary].tolist(), sizes[is_boundary].tolist())
    ]
    yield _to_range_batch(*_combine_duplicates(headers[is_boundary], texts)[:2])


def _to_range_batch(
    headers: np.ndarray, texts: np.ndarray | None = None
) -> pa.RecordBatch:
    data = (
        pa.nulls(len(headers), pa.binary())
        if texts is None
        else pa.array(texts, pa.binary())
    )
    range_columns = {
        name: np.ascontiguousarray(headers[name])
        for name in ("id", "digest", "start", "end")
    }
    return pa.record_batch({**range_columns, "data": data})
