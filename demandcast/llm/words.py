"""Splitting texts into words: as column expressions, and as arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd number near 2^64 / golden ratio. Multiplying by it spreads the low bits of a value over the high ones.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lower-cases A-Z and turns all other ASCII, except letters and digits, into spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def split_on_whitespace(text: Column) -> Column:
    """The stretches of a text between ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive runs of items, each costing no more than ``budget`` plus its last item."""
    edges = [
        *np.unique((np.cumsum(costs) - costs) // budget, return_index=True)[1].tolist(),
        len(costs),
    ]
    return map(slice, edges, edges[1:])


def slice_by_bytes(texts: pa.Array, size: int = 2**19) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes, so that a task's arrays stay small whatever its batch holds."""
    return slice_by_budget(pc.binary_length(texts).to_numpy(), size)


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """A view of ``data`` whose element ``i`` is the eight bytes from ``i`` on, as one number."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` items of every ``i``: each item's ``i``, and its place among those items."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


class TokenizedTexts:
    """The words of some UTF-8 texts: runs of digits, letters and non-ASCII characters, with A-Z lower-cased.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``origins[t]`` in ``data`` and has the words
    from ``firsts[t]`` up to ``firsts[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
        inside = np.frombuffer(self.data, np.uint8) != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.firsts = np.searchsorted(self.starts, self.origins)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        blocks = (self.ends - self.starts + 7) // 8
        word, block = expand_counts(blocks)
        at = self.starts[word] + 8 * block
        foreign_bits = 8 * np.maximum(at + 8 - self.ends[word], 0).view(np.uint64)
        mixed = (
            (sliding_uint64_view(self.data)[at] << foreign_bits >> foreign_bits)
            + block.view(np.uint64)
        ) * HASH_MULTIPLIER
        return np.add.reduceat(
            (mixed ^ (mixed >> np.uint64(29))) * HASH_MULTIPLIER,
            np.cumsum(blocks) - blocks,
        )

    def phrase(self, first: int, count: int) -> bytes:
        """``count`` words from word ``first`` on, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[first] : self.ends[first + count - 1]].split()
        )
