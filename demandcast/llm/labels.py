"""Bounded sampling of labelled documents for classifier training, and confidence bounds on sample proportions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.rows import column, text_or_empty


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int,
    seed: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Sample up to ``sample_size`` labelled ids, with their ``text``, ``label`` and seeded sampling hash ``draw``.

    The sample does not depend on the order or partitioning of either table. Null ids, null labels and labels with
    no matching document are dropped. Ids are deduplicated by taking the maximum label and text.
    """
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    ).dropna()
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .withColumn("draw", F.xxhash64(F.lit(seed), "id"))
        .orderBy("draw", "id")
        .limit(sample_size)
    )
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "draw", "label")
        .agg(F.max("text").alias("text"))
    )


def wilson_lower_bound(
    successes: np.ndarray, trials: np.ndarray, z_score: float
) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for the success rate, or 0 if there are no trials."""
    z_squared = z_score**2
    margin = z_score * np.sqrt(
        successes * (trials - successes) / np.maximum(trials, 1) + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)
