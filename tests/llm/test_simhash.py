from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash

from demandcast.llm import jobs
from demandcast.llm.components import connected_components
from demandcast.llm.simhash import (
    SimHashOptions,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    ascii_lower,
    assert_keeps_other_columns,
    count_by_value,
    documents,
    create_df,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    """Return the lowest index in each fingerprint's connected component, using an all-pairs comparison."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    roots = np.arange(len(fingerprints))
    while (
        (next_roots := np.where(adjacency, roots, len(fingerprints)).min(axis=1))
        != roots
    ).any():
        roots = next_roots
    return roots.tolist()


def expected_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_simhash(text) for _, text, *_ in rows]
    return [
        (row[0], value, rows[root][0])
        for row, value, root in zip(
            rows, fingerprints, reference_components(fingerprints)
        )
    ]


def test_near_duplicate_report_matches_all_pairs_reference(spark, small_data):
    expected = expected_groups(table(small_data, "documents", "doc_id", "text"))
    assert count_by_value(jobs.near_duplicate_report(spark, small_data)) == Counter(
        (doc_id, f"{simhash:016x}", group_id) for doc_id, simhash, group_id in expected
    )


@pytest.mark.parametrize(
    "max_distance, block_size", [(3, 1024), (3, 8), (1, 1024), (6, 30)]
)
def test_linking_preserves_components_for_chains_and_skewed_buckets(
    spark, max_distance, block_size
):
    rng = Random(max_distance)

    def flip_bits(value, count, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(500):
        fingerprints.append(
            flip_bits(fingerprints[-1], max_distance + (rng.random() < 0.2))
        )
    fingerprints += [
        flip_bits(0, rng.randint(1, 7), range(0, 64, 3)) for _ in range(400)
    ]
    fingerprints = sorted({value - (value >> 63 << 64) for value in fingerprints})

    options = SimHashOptions(max_distance=max_distance, block_size=block_size)
    edges_df = link_fingerprints(
        create_df(spark, zip(fingerprints), "fingerprint long"), options
    )
    roots = dict(connected_components(edges_df).collect())
    assert [roots.get(value, value) for value in fingerprints] == [
        fingerprints[root] for root in reference_components(fingerprints, max_distance)
    ]


def test_removes_exact_and_near_duplicates(spark):
    original = generate_text(1, 4000)
    texts = [
        generate_text(2, 300),
        original,
        original.replace(" ", "\n"),
        f"{original} more",
        generate_text(3, 300),
        "a b",
        "A  B",
    ]
    assert sorted(
        count_by_value(drop_near_duplicates(documents(spark, texts)), "doc_id")
    ) == [(0,), (1,), (4,), (5,)]


def test_handles_edge_case_rows(odd_docs):
    expected = [
        (doc_id, simhash - (simhash >> 63 << 64), group_id)
        for doc_id, simhash, group_id in expected_groups(edge_case_rows())
    ]
    assert count_by_value(find_near_duplicate_groups(odd_docs)) == Counter(expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert count_by_value(deduplicated_df, "doc_id") == Counter(
        zip([1, 4, 5, 5, None, 0, -8, 9, 10])
    )
    assert_keeps_other_columns(deduplicated_df)


def test_handles_empty_input(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()


def test_rejects_max_distance_without_recall_guarantee():
    with pytest.raises(ValueError):
        SimHashOptions(max_distance=7)
