"""Mix sources to target weights using balanced sampling.

For a source with sampling rate r, each document is included floor(r) times, plus once more with probability
r - floor(r). The extra copies are sampled with the cube method, which keeps each source's word and document counts
at their expected totals. The flight phase runs on blocks of a source in parallel and leaves up to two undecided
documents per block. These are pooled and the phase repeats until few enough remain for the landing phase.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.llm import cube
from demandcast.llm.rows import (
    column,
    lookup_by_digest,
    enumerate_occurrences,
    join_by_row_key,
    text_or_empty,
)
from demandcast.llm.words import split_on_whitespace
from demandcast.operators.ordering import add_row_numbers


@dataclass(frozen=True)
class MixOptions:
    """Options for mixing sources.

    The mix targets ``total_share`` times the corpus word count, with at most ``max_copies`` copies of a document.
    ``block_rows`` is the approximate maximum number of documents that one task samples at a time.
    """

    total_share: float = 1.5
    max_copies: int = 2
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.block_rows < 4:
            raise ValueError(
                "Blocks of fewer than four rows cannot shrink the set of open documents."
            )


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = materialize(docs.select(column(source_col).alias("source")).distinct())
    numbered = add_row_numbers(
        sources.withColumn("last", F.isnull("source")), ["last", "source"]
    )
    weight = F.lit([float(value) for value in weights])[
        ((F.col("row_no") - 1) % len(weights)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    options: MixOptions = MixOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    ``weights`` has the columns ``source`` and ``weight``. The word budget is allocated to sources by weight. Each
    target is capped at ``max_copies`` times the source's size, and the excess is redistributed. A source's sampled
    word count differs from its target by at most half the size of one of its documents.

    A null source is treated as a separate source. Sources with no words or no positive weight contribute nothing,
    and multiple weights for a source are summed. Null texts have size 0. Duplicate rows are sampled independently,
    and empty input yields an empty plan. The plan depends only on the rows and the seed, not on input order or
    partitioning.
    """
    return _build_plan(docs, weights, options, id_col, text_col, source_col).drop("key")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    options: MixOptions = MixOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row unchanged, repeated according to its ``copies`` in :func:`plan_mix`."""
    plan = _build_plan(docs, weights, options, id_col, text_col, source_col)
    return join_by_row_key(
        docs,
        id_col,
        plan.select(F.explode(F.array_repeat("key", "copies")).alias("key")),
    )


def compute_source_targets(
    sources: DataFrame, options: MixOptions = MixOptions()
) -> DataFrame:
    """Add a ``target`` word count to each source, given its ``source_size`` and non-negative ``weight``."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = options.max_copies * size
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight >= cap
        agg_exprs = (
            F.sum(size),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
        next_words_per_weight = (
            (options.total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(words_per_weight * weight, cap))
        words_per_weight = next_words_per_weight


def _build_plan(
    docs: DataFrame,
    weights: DataFrame,
    options: MixOptions,
    id_col: str,
    text_col: str,
    source_col: str,
) -> DataFrame:
    word_count = F.size(split_on_whitespace(text_or_empty(text_col))).cast("long")
    rows = enumerate_occurrences(
        docs, id_col, doc_id=column(id_col), source=column(source_col), size=word_count
    )
    rows = materialize(
        rows.withColumn("draw", F.xxhash64(F.lit(options.seed), "key", "occurrence"))
    )

    source_sizes = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("open_rows")
    )
    source_weights = weights.groupBy(F.col("source").alias("weighted")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = source_sizes.join(
        source_weights, F.col("source").eqNullSafe(F.col("weighted")), "left"
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    targets = compute_source_targets(sources, options).select(
        "source", "source_size", "target", "open_rows"
    )

    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    units = lookup_by_digest(rows, targets, ["source"], "draw").withColumn(
        "chance", rate - F.floor(rate)
    )
    copies = (F.floor(rate) + F.col("chance")).cast("int").alias("copies")
    return _sample_units(units, options.block_rows).select(
        "key", "doc_id", "source", "size", "source_size", "target", copies
    )


def _sample_units(units: DataFrame, block_rows: int) -> DataFrame:
    """Resolve each sampling unit's inclusion probability (``chance``) to 0 or 1.

    ``open_rows`` is an upper bound on the number of undecided units in a source.
    """
    is_decided = F.col("chance").isin(0.0, 1.0)
    decided_dfs = []
    while True:
        with_blocks = units.withColumn(
            "blocks", F.ceil(F.col("open_rows") / block_rows)
        )
        with_blocks = with_blocks.withColumn("block", F.pmod("draw", "blocks"))
        sampled = materialize(
            with_blocks.groupBy("source", "block").applyInArrow(
                _sample_block, with_blocks.schema
            )
        )
        decided_dfs.append(sampled.filter(is_decided))
        units = sampled.filter(~is_decided).withColumn("open_rows", 2 * F.col("blocks"))
        if units.isEmpty():
            return reduce(DataFrame.unionByName, decided_dfs)


def _sample_block(units: pa.Table) -> pa.Table:
    units = units.sort_by("draw")
    sizes = units["size"].to_pylist()
    n_blocks = units["blocks"][0].as_py()
    sample_fn = cube.fly if n_blocks > 1 else cube.draw
    probabilities = sample_fn(
        units["chance"].to_pylist(), sizes, Random(units["draw"][0].as_py() + n_blocks)
    )
    return units.set_column(
        units.schema.get_field_index("chance"),
        "chance",
        pa.array(probabilities, pa.float64()),
    )
