"""Table checksums, and feature hashing of keys and their crosses into the slots of a fixed-size linear model."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandcast.schema import FIVE_KEYS

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

BIAS_SLOT = 0
CROSS_SIZES = (2, 3, 4)

# SQL templates for hashing a list of values. MD5 is slower, but portable when state is shared with other systems.
_HASHES = {
    "murmur3": "hash({values})",
    "md5": "bigint(conv(left(md5(concat_ws('_', {values})), 8), 16, 10))",
}
_MURMUR3_SEED = 42


def choices(items: Sequence[T], sizes: Sequence[int]) -> list[tuple[T, ...]]:
    """Return all combinations of ``items`` with the given ``sizes``, in lexicographic order of their indices."""
    index_tuples = sorted(
        indices for size in sizes for indices in combinations(range(len(items)), size)
    )
    return [tuple(items[index] for index in indices) for indices in index_tuples]


def table_checksum(columns: str) -> Column:
    """Return an order-independent checksum aggregate for a table or group. ``columns`` is a SQL column list."""
    row_hash = f"CAST(xxhash64(string(struct({columns}))) AS decimal(20))"
    return F.expr(f"concat_ws('-', count(*), sum({row_hash}))")


@dataclass(frozen=True)
class SlotHashing:
    """Feature hashing into ``2 ** slot_bits`` slots. A model must use the same settings for training and scoring."""

    slot_bits: int = 23
    crosses: bool = True
    algorithm: str = "murmur3"

    def __post_init__(self) -> None:
        if self.algorithm not in _HASHES:
            raise ValueError(
                f"Unknown hash algorithm {self.algorithm!r}; choose from {sorted(_HASHES)}."
            )
        if not 1 <= self.slot_bits <= 31:
            raise ValueError(
                f"slot_bits must lie between 1 and 31, not {self.slot_bits}."
            )

    @property
    def slot_count(self) -> int:
        """The total number of slots in the model."""
        return 2**self.slot_bits

    @property
    def slots_per_row(self) -> int:
        """The number of slots per row, including the bias."""
        return 1 + len(FIVE_KEYS) + len(self._crossed(FIVE_KEYS))

    def key_slots(self) -> list[Column]:
        """Return one slot for each of the five keys, hashed from its name and value."""
        return [F.expr(self._slot([f"'{key}'", f"bigint({key})"])) for key in FIVE_KEYS]

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add the ``slots`` array: the bias, the key slots and, if enabled, all crosses of two to four key slots."""
        if self.algorithm == "md5":
            return df.withColumn("slots", self._md5_slots())
        key_cols = [f"_{key}_slot" for key in FIVE_KEYS]
        slot_exprs = [
            str(BIAS_SLOT),
            *key_cols,
            *map(self._slot, self._crossed(key_cols)),
        ]
        hashed_df = df.withColumns(dict(zip(key_cols, self.key_slots(), strict=True)))
        return hashed_df.withColumn(
            "slots", F.expr(f"array({', '.join(slot_exprs)})")
        ).drop(*key_cols)

    def by_slot(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Explode each row into one row per ``slot``, keeping the given columns."""
        # A plain explode adds a non-empty check, which would make Spark compute the slots twice.
        return self.with_slots(df).select(
            *columns, F.explode_outer("slots").alias("slot")
        )

    def map_slotted(
        self,
        df: DataFrame,
        columns: Sequence[str],
        func: Callable[[Batches], Batches],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each partition's Arrow batches, which contain ``columns`` followed by ``slots``."""
        if self.algorithm != "murmur3":
            return (
                self.with_slots(df).select(*columns, "slots").mapInArrow(func, schema)
            )
        # Transferring a slot to Python costs more than computing it there, so send only the key slots.
        key_cols = (
            slot.alias(f"_{key}_slot")
            for key, slot in zip(FIVE_KEYS, self.key_slots(), strict=True)
        )
        compute_slots = self._murmur3_slots()
        n_cols = len(columns)

        def add_slots(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.record_batch(
                [*batch.columns[:n_cols], compute_slots(*batch.columns[n_cols:])],
                [*columns, "slots"],
            )

        return df.select(*columns, *key_cols).mapInArrow(
            lambda batches: func(map(add_slots, batches)), schema
        )

    def _murmur3_slots(self) -> Callable[..., pa.Array]:
        """Return a function mapping key slots to all slots. A cross is seeded with the hash of all but its last key."""
        mask = self.slot_count - 1
        crosses = self._crossed(FIVE_KEYS)

        def rotl32(words: np.ndarray, bits: int) -> np.ndarray:
            return (words << bits) | (words >> (32 - bits))

        def murmur3_hash(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
            state = (rotl32(seeds ^ words, 13) * 5 + 0xE6546B64) ^ words.itemsize
            for shift, factor in (16, 0x85EBCA6B), (13, 0xC2B2AE35):
                state ^= state >> shift
                state *= factor
            return state ^ (state >> 16)

        def compute_slots(*key_slots: pa.Array) -> pa.Array:
            arrays = [column.to_numpy().view(np.uint32) for column in key_slots]
            words = {
                key: rotl32(arr * 0xCC9E2D51, 15) * 0x1B873593
                for key, arr in zip(FIVE_KEYS, arrays, strict=True)
            }
            hashes = {
                (key,): murmur3_hash(np.uint32(_MURMUR3_SEED), arr)
                for key, arr in words.items()
            }
            for keys in crosses:
                hashes[keys] = murmur3_hash(hashes[keys[:-1]], words[keys[-1]])
            slots = np.stack(
                [
                    np.full_like(arrays[0], BIAS_SLOT),
                    *arrays,
                    *(hashes[keys] & mask for keys in crosses),
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(0, slots.size + 1, len(slots)), slots.T.ravel().view(np.int32)
            )

        return compute_slots

    def _md5_slots(self) -> Column:
        """Compute slots in an Arrow UDF. Hashes each distinct string once per batch and avoids SQL's hex conversion."""
        mask = self.slot_count - 1
        crosses = self._crossed(FIVE_KEYS)

        def md5_hash(*parts: pa.Array | str) -> np.ndarray:
            texts = (
                pc.binary_join_element_wise(*parts, "_", null_handling="skip")
                .cast(pa.binary())
                .dictionary_encode()
            )
            distinct_texts = texts.dictionary.to_numpy(zero_copy_only=False)
            digests = b"".join(
                [
                    hashlib.md5(text, usedforsecurity=False).digest()
                    for text in distinct_texts
                ]
            )
            return (np.frombuffer(digests, ">u4")[::4] & mask).astype(np.int32)[
                texts.indices.to_numpy()
            ]

        @F.arrow_udf("array<int>")
        def md5_slots(*values: pa.Array) -> pa.Array:
            key_slots = [
                md5_hash(key, column.cast(pa.string()))
                for key, column in zip(FIVE_KEYS, values, strict=True)
            ]
            texts = {
                key: pa.array(slots).cast(pa.string())
                for key, slots in zip(FIVE_KEYS, key_slots, strict=True)
            }
            cross_slots = [md5_hash(*map(texts.get, keys)) for keys in crosses]
            slots = np.column_stack(
                [np.full_like(key_slots[0], BIAS_SLOT), *key_slots, *cross_slots]
            )
            return pa.ListArray.from_arrays(
                np.arange(0, slots.size + 1, slots.shape[1]), slots.ravel()
            )

        return md5_slots(*(F.col(key).cast("bigint") for key in FIVE_KEYS))

    def _crossed(self, keys: Sequence[str]) -> list[tuple[str, ...]]:
        return choices(keys, CROSS_SIZES) if self.crosses else []

    def _slot(self, values: Sequence[str]) -> str:
        return f"int({_HASHES[self.algorithm].format(values=', '.join(values))} & {self.slot_count - 1})"
