"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the tables ``documents``, ``labels`` and ``benchmark``. Each stage consumes the full output of
the previous stage and preserves its schema; the last adds ``shard`` and ``slot``. Empty input produces empty
output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from demandcast.lineage import materialize
from demandcast.llm.decontamination import drop_contaminated
from demandcast.llm.interleaving import assign_shards, write_shards
from demandcast.llm.jobs import SHARDS, SOURCE_WEIGHTS, read_table
from demandcast.llm.mixing import assign_cyclic_weights, mix_sources
from demandcast.llm.quality import drop_low_quality, learn_quality_rules
from demandcast.llm.simhash import drop_near_duplicates
from demandcast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules. Null and empty texts count as too short."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Repeated rows are duplicates, as are all texts with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Upsampled documents appear as duplicate rows."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a unique position in equal-sized shards that preserve the source mix."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into training shards."
    )
    parser.add_argument("data_dir", metavar="DATA_DIR")
    parser.add_argument(
        "output_dir", metavar="OUTPUT_DIR", help="a new folder for the shards"
    )
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data_dir), arguments.output_dir)
