from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from demandcast.llm import cube, jobs
from demandcast.llm.mixing import (
    MixOptions,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_keeps_other_columns,
    count_by_value,
    create_df,
    edge_case_rows,
    table,
    split_words,
)
from tests.support import to_pandas

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget, total_weight = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sources if s not in capped)
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in sources
            if source not in capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def source_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = Random(0)
    sizes = [0, 5, 5, 5, 5, 900, *(rng.randrange(200) for _ in range(24))]
    probabilities = [0.0, 1.0, *(rng.random() for _ in range(28))]
    samples = np.array([cube.fly(probabilities, sizes, rng) for _ in range(3000)])
    np.testing.assert_allclose(samples.sum(axis=1), sum(probabilities))
    np.testing.assert_allclose(samples @ sizes, np.dot(probabilities, sizes))
    np.testing.assert_allclose(samples.mean(axis=0), probabilities, atol=0.04)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2


def test_landing_phase_selects_closest_total():
    assert cube.run_landing_phase([1.0, 0.45, 0.4], [7, 100, 90]) == [1.0, 0.0, 1.0]


def test_mix_report_meets_capped_targets(spark, small_data):
    rows = table(small_data, "documents", "doc_id", "text", "source")
    sizes = source_sizes(rows)
    targets = reference_targets(sizes)
    report = to_pandas(jobs.mix_report(spark, small_data))
    assert dict(zip(report.doc_id, report["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text, _ in rows
    }
    assert (report.taken <= 2 * report["size"]).all()
    for source, group in report.groupby("source"):
        assert set(group.source_size) == {sizes[source]}
        np.testing.assert_allclose(group.target, targets[source])
        assert abs(group.taken.sum() - targets[source]) <= min(
            group["size"].max() / 2, 0.05 * targets[source]
        )


def test_small_blocks_balance_word_and_document_counts_regardless_of_partitioning(
    spark,
):
    rng = Random(1)
    docs = create_df(
        spark,
        [(n, "w " * rng.randint(1, 60), "ab"[n % 3 > 0]) for n in range(1500)],
        DOCUMENTS_SCHEMA,
    )
    weights = create_df(spark, [("a", 1.0), ("b", 1.0)], WEIGHTS_SCHEMA)
    options = MixOptions(total_share=0.9, block_rows=32)
    plan = plan_mix(docs, weights, options)
    assert count_by_value(plan) == count_by_value(
        plan_mix(docs.repartition(5), weights, options)
    )
    for _, group in to_pandas(plan).groupby("source"):
        target = group.target.iloc[0]
        rate = group.target.iloc[0] / group.source_size.iloc[0]
        assert abs(group.copies @ group["size"] - target) <= 30
        assert abs(group.copies.sum() - rate * len(group)) < 2


def test_edge_case_rows(odd_docs):
    weights = assign_cyclic_weights(odd_docs, (5, 2, 1))
    plan = plan_mix(odd_docs, weights)
    assert count_by_value(plan, "doc_id", "size") == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in edge_case_rows()
    )
    assert dict(list(count_by_value(plan, "source", "target"))) == pytest.approx(
        reference_targets(source_sizes(edge_case_rows()))
    )
    mixed = mix_sources(odd_docs, weights)
    assert mixed.columns == odd_docs.columns
    assert count_by_value(mixed, "doc_id") == Counter(
        (row.doc_id,) for row in plan.collect() for _ in range(row.copies)
    )
    assert_keeps_other_columns(mixed)


def test_empty_or_unweighted_sources_are_not_sampled(spark):
    docs = create_df(
        spark,
        [(1, "a b", "kept"), (2, None, "empty"), (3, "c d", "unweighted")],
        DOCUMENTS_SCHEMA,
    )
    plan = plan_mix(
        docs,
        create_df(
            spark, [("kept", 1.0), ("empty", 9.0), ("absent", 9.0)], WEIGHTS_SCHEMA
        ),
    )
    assert set(count_by_value(plan, "doc_id", "target", "copies")) == {
        (1, 4.0, 2),
        (2, 0.0, 0),
        (3, 0.0, 0),
    }


def test_empty_input(no_docs):
    assert plan_mix(no_docs, assign_cyclic_weights(no_docs, (1,))).isEmpty()
