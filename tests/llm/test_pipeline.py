from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from demandcast.lineage import materialize
from demandcast.llm import jobs
from tests.llm.support import assert_keeps_other_columns, count_by_value

# For each stage: its report, and a SQL expression for the expected number of copies of each document.
DECISIONS = [
    (jobs.quality_report, "int(kept)"),
    (jobs.near_duplicate_report, "int(doc_id = component_id)"),
    (jobs.contamination_report, "int(NOT contaminated)"),
    (jobs.mix_report, "copies"),
]


def test_each_stage_applies_its_operator_to_previous_stage_output(
    spark, small_data, tmp_path
):
    docs = source = jobs.read_table(spark, small_data, "documents")
    for (name, stage), (report, copies_expr) in zip(corpus_pipeline.STAGES, DECISIONS):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        for table_name in "labels", "benchmark":
            (tmp_path / name / f"{table_name}.parquet").symlink_to(
                f"{small_data}/{table_name}.parquet"
            )
        expected_copies = dict(
            report(spark, str(tmp_path / name))
            .selectExpr("doc_id", copies_expr)
            .collect()
        )
        assert len(set(expected_copies.values())) > 1
        docs = materialize(stage(spark, docs, small_data))
        assert docs.dtypes == source.dtypes
        assert count_by_value(docs) == Counter(
            {row: expected_copies.get(row[0], 0) for row in count_by_value(source)}
        )

    sharded = corpus_pipeline.run(spark, small_data)
    assert count_by_value(sharded.drop("shard", "slot")) == count_by_value(docs)
    assert set(count_by_value(sharded, "shard", "slot").values()) == {1}
    assert len(count_by_value(sharded, "shard")) == jobs.SHARDS


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tiny_data, odd_docs, no_docs, name, stage
):
    result = stage(spark, odd_docs, tiny_data)
    assert result.columns == odd_docs.columns + ["shard", "slot"] * (name == "sharding")
    assert_keeps_other_columns(result)
    assert stage(spark, no_docs, tiny_data).isEmpty()


def test_preserves_conflicting_input_columns_except_shard_and_slot(
    spark, tiny_data, odd_docs
):
    column_names = [
        "n_words",
        "kept",
        "component_id",
        "contaminated",
        "target",
        "Shard",
        "slot",
    ]
    docs = odd_docs.withColumns(dict.fromkeys(column_names, F.lit("mine")))
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, tiny_data))
    assert set(count_by_value(docs, *column_names[:5])) == {("mine",) * 5}
    assert docs.dtypes[-2:] == [("shard", "int"), ("slot", "bigint")]
