from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq

from demandcast.llm import jobs
from demandcast.llm.interleaving import assign_shards, write_shards
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_keeps_other_columns,
    assert_no_python_udfs,
    count_by_value,
    create_df,
    edge_case_rows,
    table,
)


def assert_balanced_and_contiguous(sharded, num_shards):
    slot_counts = count_by_value(sharded, "shard", "slot")
    sizes = [
        sum(
            count for (row_shard, _), count in slot_counts.items() if row_shard == shard
        )
        for shard in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert slot_counts == Counter(
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    )


def test_shard_report_assigns_each_document_once(spark, small_data):
    report = jobs.shard_report(spark, small_data)
    encoded_docs = [
        (doc_id, text.encode())
        for doc_id, text in table(small_data, "documents", "doc_id", "text")
    ]
    expected = Counter(
        (doc_id, len(data) + 16, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded_docs
    )
    assert (
        count_by_value(report, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_balanced_and_contiguous(report, 40)
    assert_no_python_udfs(report)


def test_each_shard_and_its_first_half_preserve_source_proportions(spark):
    sizes = {"hot": 3000, "mid": 900, None: 250, "rare": 50}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    sharded = assign_shards(
        create_df(
            spark,
            [(n, "", source) for n, source in enumerate(sources)],
            DOCUMENTS_SCHEMA,
        ),
        7,
    )
    for df, fraction in (sharded, 1 / 7), (sharded.filter("slot < 300"), 1 / 14):
        counts = count_by_value(df, "shard", "source")
        for source, size in sizes.items():
            assert all(
                abs(counts[shard, source] - size * fraction) <= 2 for shard in range(7)
            )


def test_sharding_depends_only_on_rows_and_seed(spark):
    docs = create_df(
        spark,
        [(n, "", f"site{n}" if n % 2 else "web") for n in range(300)],
        DOCUMENTS_SCHEMA,
    )
    assignments = count_by_value(assign_shards(docs, 4))
    assert assignments == count_by_value(assign_shards(docs.repartition(7), 4))
    assert (assignments & count_by_value(assign_shards(docs, 4, seed=1))).total() < 20


def test_writes_all_edge_case_rows_in_slot_order(odd_docs, tmp_path):
    sharded = assign_shards(odd_docs, 3)
    assert count_by_value(sharded, "doc_id", "text", "source") == Counter(
        edge_case_rows()
    )
    assert_balanced_and_contiguous(sharded, 3)
    assert_keeps_other_columns(sharded)
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("part-*"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(5))


def test_fewer_rows_than_shards(odd_docs, no_docs):
    assert_balanced_and_contiguous(assign_shards(odd_docs, 40), 40)
    assert assign_shards(no_docs, 40).isEmpty()
