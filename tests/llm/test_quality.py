from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from demandcast.llm import jobs
from demandcast.llm.decision_list import DecisionList, Threshold, learn_decision_list
from demandcast.llm.labels import sample_labelled_docs
from demandcast.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.llm.support import (
    assert_keeps_other_columns,
    assert_no_python_udfs,
    count_by_value,
    documents,
    create_df,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)
from tests.support import physical_plan

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_quality_report_has_exact_counts_without_python_udfs_or_shuffle(
    spark, small_data
):
    report = jobs.quality_report(spark, small_data)
    rows = table(small_data, "documents", "doc_id", "text")
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert count_by_value(report, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    assert report.filter("base_failed AND kept").isEmpty()
    assert_no_python_udfs(report)
    assert "Exchange" not in physical_plan(report)


def test_learned_rules_generalize_to_held_out_labels(spark, small_data):
    docs, labels = (
        jobs.read_table(spark, small_data, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    held_out = (
        evaluate_quality(docs, rules)
        .filter("NOT base_failed")
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
    )
    pass_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.35


def test_sequential_covering_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in "abcd"}
    is_bad = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.95)
    rules = learn_decision_list(features, is_bad ^ (rng.random(4000) < 0.03)).rules
    actual = {
        frozenset(
            (condition.statistic, condition.above, round(condition.limit * 20) / 20)
            for condition in rule
        )
        for rule in rules
    }
    assert actual == {
        frozenset({("a", True, 0.7), ("b", False, 0.4)}),
        frozenset({("c", True, 0.95)}),
    }


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(1)
    assert not learn_decision_list(
        {name: rng.random(3000) for name in "abcd"}, rng.random(3000) < 0.03
    ).rules


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        ((Threshold("symbols_per_word", True, 0.5),), (Threshold("n_words", True, 40),))
    )
    docs = documents(
        spark,
        [
            generate_text(0, 40),
            generate_text(1, 41),
            generate_text(2, 50).replace(" ", "# "),
        ],
    )
    expected = {
        (0, None, True),
        (1, "n_words > 40", False),
        (2, "symbols_per_word > 0.5", False),
    }
    assert (
        set(
            count_by_value(
                evaluate_quality(docs, rules), "doc_id", "rejected_by", "kept"
            )
        )
        == expected
    )
    assert count_by_value(drop_low_quality(docs, rules), "doc_id") == {(0,): 1}


def test_repetition_boundary_cases(spark):
    passage = generate_text(0, 15)
    texts = [
        "a " * 8,
        "a " * 9,
        f"{passage} {generate_text(1, 70)} {passage}",
        f"{passage} {generate_text(1, 69)} {passage}",
    ]
    texts += ["x\n\nx\n \n \nx \nx\r\nx", generate_text(3, 20_000) * 2]
    evaluated = evaluate_quality(documents(spark, texts), DecisionList())
    assert count_by_value(
        evaluated, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == Counter((doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts))


def test_edge_case_rows(spark, odd_docs):
    rules = learn_quality_rules(
        odd_docs,
        create_df(
            spark,
            [(None, 0), (4, None), (5, 1), (5, 0), (1, 0), (99, 0)],
            LABELS_SCHEMA,
        ),
    )
    evaluated = evaluate_quality(odd_docs, rules)
    assert count_by_value(
        evaluated, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text, _ in edge_case_rows()
    )
    assert_keeps_other_columns(evaluated)
    filtered = drop_low_quality(odd_docs, rules)
    assert filtered.columns == odd_docs.columns
    assert count_by_value(filtered, "doc_id") == Counter(
        zip([4, 5, 5, 5, None, None, 0, -8])
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, map(str, range(100)))
    labels = create_df(spark, [(n, n % 2) for n in range(500)], LABELS_SCHEMA)
    columns = "doc_id", "text", "quality"
    first, second = (
        count_by_value(
            sample_labelled_docs(docs.repartition(n), labels, 30, 0, *columns)
        )
        for n in (1, 5)
    )
    assert first == second and first.total() == 30


def test_empty_input(spark, no_docs):
    assert evaluate_quality(
        no_docs, learn_quality_rules(no_docs, create_df(spark, [], LABELS_SCHEMA))
    ).isEmpty()
