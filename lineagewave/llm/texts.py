"""Words of whole texts, their 64-bit codes, and hashes of word windows.

A word is a maximal run of characters other than the space and the ASCII
control characters 9 to 13. Working on UTF-8 bytes splits at exactly those.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Texts handled at a time, so that a task holds few texts as Python objects.
SLICE_ROWS = 256
#: Words whose codes a task remembers; a full table starts again.
REMEMBERED_WORDS = 300_000
#: Odd multipliers of the window hashes; two of them make a 128-bit hash.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """A hash of a row's id and text: equal rows share it, others do not."""
    return F.xxhash64(docs[id_col], docs[text_col])


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def words(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


class Remembered(dict):
    """A dict that computes missing values and forgets everything when full."""

    def __init__(self, compute, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


_CODES = Remembered(xxh3_64_intdigest)


def word_codes(found: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit code per word; equal words have equal codes everywhere."""
    return np.fromiter(map(_CODES.__getitem__, found), np.uint64, len(found))


def window_hashes(codes: np.ndarray, size: int, base: int = BASES[0]) -> np.ndarray:
    """A hash of every run of ``size`` codes, by its first position.

    Hashes of runs of 1, 2, 4, ... codes are joined as the bits of ``size``
    ask, so the work grows with the logarithm of the window.
    """
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, block, length = np.zeros(n, np.uint64), 0, codes, 1
    while length <= size:
        shift = np.uint64(pow(base, length, 2**64))
        if size & length:
            total = total * shift + block[done : done + n]
            done += length
        if 2 * length <= size:
            block = block[:-length] * shift + block[length:]
        length *= 2
    return total


def signed(hashes: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as the signed ones that Spark's bigint holds."""
    return pa.array(hashes.view(np.int64))
