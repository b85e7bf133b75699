"""Merge and remove text spans, each defined by a zero-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.rows import bind_once

SPANS_TYPE = "array<struct<start:int,end:int>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) rows into a sorted ``spans`` array for each ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_spans = (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged_spans.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def remove_span_bytes(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` with ``spans`` removed. Spans must be sorted, disjoint byte ranges."""

    def remove_spans(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    return bind_once(text.cast("binary"), remove_spans)


def remove_span_text(text: Column, spans: Column) -> Column:
    """Remove characters of ``text`` that are fully contained in a span. Spans must be sorted, disjoint byte ranges."""

    def remove_spans(data: Column) -> Column:
        def is_char_boundary(offset: Column) -> Column:
            return ~F.substring(data, offset + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        def find_boundary(offset: Column, direction: int) -> Column:
            return F.coalesce(
                F.get(
                    F.filter(
                        F.sequence(offset, offset + 3 * direction), is_char_boundary
                    ),
                    0,
                ),
                offset,
            )

        def align_span(span: Column) -> Column:
            return F.struct(
                find_boundary(span["start"], 1).alias("start"),
                find_boundary(span["end"], -1).alias("end"),
            )

        return remove_span_bytes(
            data,
            F.filter(
                F.transform(spans, align_span), lambda span: span["start"] < span["end"]
            ),
        )

    return bind_once(text.cast("binary"), remove_spans).cast("string")
