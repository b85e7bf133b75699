"""Segment concatenated names, such as ``bestcasinobets``, into their most likely words under a unigram model.

The model is a DataFrame of any size. It is joined to the substrings of each distinct name, so the Viterbi search
receives only the words that occur in that name.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.llm.rows import row_digest, lookup_by_digest
from demandcast.session import create_local_df

MAX_WORD_LENGTH = 24

# Assume 1% of words are out of vocabulary, with each letter drawn uniformly from a 26-letter alphabet.
_UNKNOWN_WORD_COST = math.log(100)
_UNKNOWN_LETTER_COST = math.log(26)


def letter_runs(text: Column) -> Column:
    """Extract lowercased sequences of consecutive letters from ``text``."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def unigram_costs(
    docs: DataFrame,
    text: Column,
    known_words: Sequence[str] = (),
    min_known_freq: float = 1e-3,
) -> DataFrame:
    """Return each ``word`` in the corpus with its ``cost``, the negative log of its relative frequency.

    Each of ``known_words`` gets a relative frequency of at least ``min_known_freq``, even if absent from the corpus.
    """
    counts = materialize(
        docs.select(F.explode(letter_runs(text)).alias("word")).groupBy("word").count()
    )
    total = counts.agg(F.sum("count")).first()[0] or 1
    freqs = counts.select("word", (F.col("count") / total).alias("share"))
    is_known = F.col("word").isin(*known_words)
    min_freqs = create_local_df(
        docs.sparkSession,
        [(word, min_known_freq) for word in known_words],
        "word string, share double",
    )
    known_freqs = (
        freqs.filter(is_known).union(min_freqs).groupBy("word").agg(F.max("share"))
    )
    return (
        freqs.filter(~is_known)
        .union(known_freqs)
        .select("word", (-F.log("share")).alias("cost"))
    )


def segment_names(names: DataFrame, costs: DataFrame) -> DataFrame:
    """Segment each distinct, non-null ``name`` into ``words`` that concatenate back to the name.

    Vocabulary matches are limited to ``MAX_WORD_LENGTH`` letters, and substrings that fit the model poorly are left
    unsplit. Ties are broken in favour of the longer last word.
    """

    @F.arrow_udf("array<string>")
    def viterbi(texts: pa.Array, word_costs: pa.Array) -> pa.Array:
        cost_maps = (
            {entry["word"]: entry["cost"] for entry in entries.as_py() or ()}
            for entries in word_costs
        )
        return pa.array(
            list(map(likeliest_words, texts.to_pylist(), cost_maps)),
            pa.list_(pa.string()),
        )

    def get_prefixes(window: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(window)),
            lambda length: F.left(window, length),
        )

    # Key substrings by a digest of the name to avoid copying a very long name into every substring row.
    distinct_names = materialize(
        names.select("name").dropna().distinct().withColumn("key", row_digest("name"))
    )
    windows = F.regexp_extract_all("name", F.lit(f"(?=(.{{1,{MAX_WORD_LENGTH}}}))."), 1)
    candidates = F.array_distinct(F.flatten(F.transform(windows, get_prefixes)))
    substrings = distinct_names.select("key", F.explode(candidates).alias("word"))
    candidate_costs = materialize(
        costs.join(substrings.select("word").distinct(), "word", "left_semi")
    )
    matches = lookup_by_digest(substrings, candidate_costs, ["word"], "key", "inner")
    costs_by_name = matches.groupBy("key").agg(
        F.collect_list(F.struct("word", "cost")).alias("options")
    )
    return distinct_names.join(costs_by_name, "key", "left").select(
        "name", viterbi("name", "options").alias("words")
    )


def likeliest_words(name: str, costs: Mapping[str, float]) -> list[str]:
    """Return the minimum-cost segmentation of ``name`` using the Viterbi algorithm."""
    best = [(0.0, 0)]
    best_unknown = (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[-1][0] + _UNKNOWN_WORD_COST, end - 1))
        best_unknown = (cost + _UNKNOWN_LETTER_COST, start)
        starts = range(max(end - MAX_WORD_LENGTH, 0), end)
        best.append(
            min(
                best_unknown,
                *((best[i][0] + costs.get(name[i:end], math.inf), i) for i in starts),
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
