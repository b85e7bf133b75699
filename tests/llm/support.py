"""Synthetic documents and shared helpers for the corpus tests."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from demandcast.session import create_local_df
from tests.support import physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus one that needs quoting. Each column's value is its name.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "_key",
        "_fields",
        "_counts",
        "_findings",
        "_repeats",
        "_high",
        "_wording",
        "_piece",
        "a.b",
    ),
    *(
        "id",
        "label",
        "draw",
        "data",
        "start",
        "rank",
        "count",
        "size",
        "copies",
        "fingerprint",
        "occurrence",
    ),
)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_local_df(spark, rows, schema).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no long word sequence with text from other seeds."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\n\x0b\x0c\r ", None),
        (4, generate_text(4, 60), None),
        (5, generate_text(5, 70), "books"),
        (5, generate_text(5, 70), "books"),
        (5, generate_text(55, 50), "web"),
        (None, generate_text(6, 80), "books"),
        (None, generate_text(66, 45), "books"),
        (None, None, None),
        (0, generate_text(6, 80), "web"),
        (-8, generate_text(8, 60_000), "books"),
        (9, "x" * 30_000, "web"),
        (10, "Ünï\u00a0çode 🙂 \x00 ÀB " * 30, "web"),
    ]


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def count_by_value(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def assert_keeps_other_columns(result: DataFrame) -> None:
    assert set(
        count_by_value(result, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) == {CONFLICTING_COLUMNS}


def assert_no_python_udfs(result: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))
