from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.llm import jobs
from demandcast.llm.suffix_dedup import RepeatOptions, find_repeats, remove_repeats
from demandcast.llm.suffix_sort import (
    split_anchored_pieces,
    multikey_quicksort,
    find_repeated_ranges,
)
from demandcast.llm.words import sliding_uint64_view
from tests.llm.support import (
    assert_keeps_other_columns,
    count_by_value,
    documents,
    edge_case_rows,
    generate_text,
    sha256,
    table,
)


def reference_repeated_ranges(texts, window):
    """Yield each text's maximal ranges covered by repeated windows, using brute-force counting."""
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for text in texts:
        covered = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                covered[start : start + window] = b"\1" * window
        yield tuple(run.span() for run in re.finditer(b"\1+", covered))


def assert_exact(docs, rows, options):
    expected = reference_repeated_ranges(
        [(row[1] or "").encode() for row in rows], options.min_bytes
    )
    repeats_df = find_repeats(docs, options)
    spans = Counter(
        (row.doc_id, tuple(map(tuple, row.repeats))) for row in repeats_df.collect()
    )
    assert spans == Counter(zip((row[0] for row in rows), expected))
    return repeats_df


def test_multikey_quicksort_orders_suffixes():
    data = bytes(Random(0).choices(b"\0\0\0\0\0\0a\xff", k=3000)) + bytes(40)
    order = multikey_quicksort(sliding_uint64_view(data, ">"), np.arange(3000), 32)
    assert [data[offset : offset + 32] for offset in order] == sorted(
        data[offset : offset + 32] for offset in range(3000)
    )


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.text("ab\0", min_size=9, max_size=60).map(str.encode), min_size=1, max_size=6
    ),
    st.integers(1, 9),
)
def test_sorting_only_anchors_finds_every_repeat(texts, lead):
    data = b"".join(texts)
    _, starts, anchors, ends = split_anchored_pieces(
        data, np.array(list(map(len, texts))), 9, lead
    )
    pieces = b"".join(data[start:end] for start, end in zip(starts, ends))
    actual_ranges = zip(
        *find_repeated_ranges(pieces, ends - starts, anchors - starts, 9, lead)
    )
    spans_by_text = zip(
        np.cumsum([0, *map(len, texts)]), reference_repeated_ranges(texts, 9)
    )
    expected = {
        text_start + offset
        for text_start, spans in spans_by_text
        for span in spans
        for offset in range(*span)
    }
    assert {
        starts[piece] + offset
        for piece, start, end in actual_ranges
        for offset in range(start, end)
    } == expected


def test_repeat_report_matches_brute_force_reference(spark, tiny_data):
    rows = [
        (doc_id, text.encode())
        for doc_id, text in table(tiny_data, "documents", "doc_id", "text")
    ]
    expected = Counter()
    for (doc_id, data), spans in zip(
        rows, reference_repeated_ranges([data for _, data in rows], 200)
    ):
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        remaining = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        expected[
            doc_id, len(data), len(data) - len(remaining), len(spans), sha256(remaining)
        ] += 1
    assert count_by_value(jobs.repeat_report(spark, tiny_data)) == expected


@pytest.mark.parametrize("window", [200, 25])
def test_finds_frequent_passages_across_bucket_boundaries(spark, window):
    rng = Random(window)
    passages = [
        generate_text(size, 99).encode()[:size].decode(errors="ignore")
        for size in (window - 4, window, 2 * window)
    ]

    def generate_padding():
        return "".join(rng.choices("abcdefgh", k=rng.randrange(12)))

    texts = [
        generate_padding() + rng.choice(passages) + generate_padding()
        for _ in range(150)
    ] + [generate_text(n, 60) for n in range(20)]
    options = RepeatOptions(window, bucket_suffixes=8, max_buckets=24)
    assert_exact(
        documents(spark, texts).repartition(6), list(enumerate(texts)), options
    )


def test_finds_duplicate_pair_across_partition_and_bucket_boundaries(spark):
    texts = [generate_text(0, 99).encode()[:200].decode()] * 2
    docs = documents(spark, texts).repartitionByRange(2, "doc_id")
    assert_exact(docs, list(enumerate(texts)), RepeatOptions(bucket_suffixes=1))


def test_remove_repeats_preserves_utf8_character_boundaries(spark):
    docs = documents(spark, ["aé-shared-text-é1", "bĩ-shared-text-è2", "short", None])
    assert count_by_value(remove_repeats(docs, RepeatOptions(10)), "text") == Counter(
        zip(["aéé1", "bĩè2", "short", None])
    )


def test_handles_edge_case_rows(odd_docs):
    assert_keeps_other_columns(
        assert_exact(odd_docs, edge_case_rows(), RepeatOptions())
    )


def test_handles_empty_input(no_docs):
    assert find_repeats(no_docs).isEmpty()
