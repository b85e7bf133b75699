"""Filter documents by quality using interpretable rules: two base rules, then a decision list learned from labels.

Features and rules are column expressions, so evaluating a corpus takes one scan with no shuffle or Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.decision_list import DecisionList, learn_decision_list
from demandcast.llm.labels import sample_labelled_docs
from demandcast.llm.rows import bind_once, text_or_empty, unique_column_name
from demandcast.llm.words import WORD_PATTERN, split_on_whitespace

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityOptions:
    """Thresholds for the base rules and training settings for the learned rules.

    A text fails if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of its words are in
    repeated n-grams of length ``window_words``. Rules are learned from at most ``max_examples`` labelled
    documents, and their rejection precision must exceed ``min_precision``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    window_words: int = 8
    max_examples: int = 20_000
    min_precision: float = 0.5
    seed: int = 0


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    options: QualityOptions = QualityOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DecisionList:
    """Learn a decision list that predicts label 0 (low quality) among documents that pass the base rules.

    Only features of the sample from :func:`sample_labelled_docs` are collected to the driver. Unless both classes
    are present, the list is empty and rejects nothing.
    """
    sample = sample_labelled_docs(
        docs, labels, options.max_examples, options.seed, id_col, text_col, label_col
    )
    counts = F.col("counts")
    features = _rule_features(counts)
    train_df = _with_counts(sample, "counts", "text", options).filter(
        ~_fails_base_rules(counts, options)
    )
    rows = sorted(train_df.select("draw", "label", *features.values()).collect())
    labels_and_features = (
        np.array([row[1:] for row in rows], float)
        .reshape(len(rows), len(features) + 1)
        .T
    )
    examples = dict(zip(features, labels_and_features[1:], strict=True))
    is_low_quality = labels_and_features[0] == 0
    return learn_decision_list(
        examples, is_low_quality, min_precision=options.min_precision, seed=options.seed
    )


def evaluate_quality(
    docs: DataFrame,
    rules: DecisionList,
    options: QualityOptions = QualityOptions(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``rejected_by`` (the first matching learned rule) and ``kept``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols`` counts characters
    in ``#*$%&|<>``, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any repeated n-gram, including its first occurrence.

    Rows are evaluated independently and without truncation, so duplicate rows get identical results and empty input
    gives empty output. For null or empty text, all counts are 0 and the minimum word count rule fails.
    """
    counts_col = unique_column_name(docs, "_counts")
    counts = F.col(counts_col)
    failed = _fails_base_rules(counts, options)
    rejected_by = rules.first_match(_rule_features(counts))
    rule_results = {
        "base_failed": failed,
        "rejected_by": rejected_by,
        "kept": ~failed & rejected_by.isNull(),
    }
    output_cols = {name: counts[name] for name in COUNT_COLUMNS} | rule_results
    return (
        _with_counts(docs, counts_col, text_col, options)
        .withColumns(output_cols)
        .drop(counts_col)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: DecisionList,
    options: QualityOptions = QualityOptions(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, without adding or changing columns."""
    counts_col = unique_column_name(docs, "_counts")
    passes_rules = (
        ~_fails_base_rules(F.col(counts_col), options)
        & rules.first_match(_rule_features(F.col(counts_col))).isNull()
    )
    return (
        _with_counts(docs, counts_col, text_col, options)
        .filter(passes_rules)
        .drop(counts_col)
    )


def _fails_base_rules(counts: Column, options: QualityOptions) -> Column:
    n_words = counts["n_words"]
    return (n_words < options.min_words) | (
        100 * counts["n_repeat_words"] > options.max_repeat_percent * n_words
    )


def _rule_features(counts: Column) -> dict[str, Column]:
    """Return the feature expressions available to learned rules."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "n_words": counts["n_words"],
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
    }


def _with_counts(
    docs: DataFrame, counts_col: str, text_col: str, options: QualityOptions
) -> DataFrame:
    text = text_or_empty(text_col)

    def count_ascii_chars(pattern: str) -> Column:
        return F.octet_length(text) - F.octet_length(
            F.regexp_replace(text, pattern, "")
        )

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_repeat_words": _count_repeated_words(words, options.window_words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_symbols": count_ascii_chars("[#*$%&|<>]"),
            "n_capitals": count_ascii_chars("[A-Z]"),
            "n_digits": count_ascii_chars("[0-9]"),
            "n_punctuation": count_ascii_chars(r"\p{Punct}"),
        }
        return F.struct(
            *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = bind_once(
        split_on_whitespace(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )
    # Use explode to evaluate the counts once. Catalyst would inline a plain column into every filter that reads it.
    return docs.withColumn(counts_col, F.explode(F.array(counts)))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams. N-gram strings are built only if a duplicate hash is found."""
    starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, ngram_size))
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, ngram_size)).alias("text"),
            start.alias("start"),
        )

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["text"].isin(
                F.get(ngrams, idx - 1)["text"], F.get(ngrams, idx + 1)["text"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(offsets: Column) -> Column:
        increments = F.transform(
            offsets,
            lambda start, idx: F.least(
                start - F.get(offsets, idx - 1), F.lit(ngram_size)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - ngram_size + 1, 0)
        .otherwise(
            bind_once(
                bind_once(
                    F.sort_array(F.transform(starts, build_ngram)), find_repeated_starts
                ),
                count_covered_words,
            )
        )
    )
