from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.llm.rows import lookup_by_digest, enumerate_occurrences, join_by_row_key
from tests.llm.support import count_by_value, create_df
from tests.support import physical_plan, create_session_with_settings


def test_row_key_distinguishes_rows_differing_only_in_null_position(spark):
    rows = [(None, "a", None), (None, None, "a"), (0, "a", None), (0, "a", None)]
    df = create_df(spark, rows, "doc_id long, left string, right string").withColumn(
        "map", F.expr("map(1, 2)")
    )
    assert count_by_value(
        join_by_row_key(df, "doc_id", enumerate_occurrences(df, "doc_id")),
        "doc_id",
        "left",
        "right",
    ) == Counter(rows)


def test_join_by_row_key_shuffles_each_side_once(shuffling_spark):
    df = create_df(shuffling_spark, [(1, "a"), (2, "b")], "doc_id long, text string")
    occurrences = materialize(enumerate_occurrences(df, "doc_id"))
    assert (
        physical_plan(join_by_row_key(df, "doc_id", occurrences)).count("Exchange") == 2
    )


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    session = create_session_with_settings(
        spark, settings | {"spark.sql.adaptive.enabled": "false"}
    )
    df = session.range(90_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'a' AS text", "7 AS _salt"
    )
    occurrences = enumerate_occurrences(df, "doc_id")
    joined = join_by_row_key(df, "doc_id", occurrences)
    for result in (occurrences, joined):
        partition_sizes = [
            size for _, size in result.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 10_000
    assert count_by_value(joined.filter("doc_id IS NULL")) == Counter(
        (None, "a", 7, occurrence) for occurrence in range(1, 30_001)
    )


def test_salted_lookup_matches_hot_null_key_with_conflicting_column_names(
    shuffling_spark,
):
    df = shuffling_spark.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, 'a', NULL) AS name", "7 AS _piece", "8 AS _low"
    )
    lookup_df = create_df(
        shuffling_spark, [("a", 1), (None, 2)], "name string, value int"
    )
    joined = lookup_by_digest(df, lookup_df, ["name"], "id")
    assert count_by_value(joined.drop("id")) == {
        ("a", 7, 8, 1): 3000,
        (None, 7, 8, 2): 6000,
    }
