"""Choose documents that resemble good text by importance resampling.

Two generative models draw hashed word n-grams independently: one is fitted
to target text, one to all text. A document's log weight is the log ratio of
its chances under both. Adding Gumbel noise to the log weights and taking the
k largest draws k documents without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagewave.llm.texts import BASES, row_key, slices, window_hashes, word_codes, words
from lineagewave.operators.graph import ranked
from lineagewave.session import cut, map_arrow

BUCKETS = 1 << 14
SMOOTHING = 1.0
#: Words and pairs that a text needs to be judged by its own; a shorter one is filled up with the least likely ones.
ENOUGH = 32
SEED = 23


def buckets(text: str | None) -> np.ndarray:
    """Buckets of all words and pairs of words of a text."""
    codes = word_codes(words(text))
    hashed = np.concatenate([codes * np.uint64(BASES[0]), window_hashes(codes, 2)])
    return (hashed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def log_ratios(target: DataFrame, raw: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log of the target model's chance over the raw model's for every bucket.

    Counts cover all texts; one number for each model and bucket reaches the
    driver. Without target text, or without any text, all ratios are zero.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                total += np.bincount(buckets(text), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    def chances(texts: DataFrame) -> np.ndarray:
        counts = np.zeros(BUCKETS)
        sums = map_arrow(texts.select(text_col), run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
        for row in sums.collect():
            counts[row.bucket] = row.n
        return (counts + SMOOTHING) / (counts.sum() + SMOOTHING * BUCKETS) if counts.any() else np.array([])

    wanted, seen = chances(target), chances(raw)
    return np.log(wanted / seen) if len(wanted) and len(seen) else np.zeros(BUCKETS)


def resample(
    docs: DataFrame,
    ratios: np.ndarray,
    keep_share: float,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``keep_share`` of the rows by their importance.

    Returns every row's id, ``log_weight``, ``kept`` and ``row_key``. The noise
    comes from a hash of the row, so a repeated task draws the same rows. A text
    of fewer than ``ENOUGH`` words and pairs of words says little about itself, so
    the missing ones count as those that the target is least likely to have. Null
    and empty texts therefore come last. Ties, as between equal rows, are broken
    arbitrarily, so that the number of rows kept is exact.
    """
    least = float(ratios.min())
    kind = docs.schema[id_col].dataType.simpleString()

    def weight(text: str | None) -> float:
        own = buckets(text)
        return float(ratios[own].sum()) + least * max(0, ENOUGH - len(own))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            weights = [weight(t) for t in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(weights, pa.float64())], ["row_key", id_col, "log_weight"])

    rows = docs.select(row_key(docs, id_col, text_col).alias("row_key"), docs[id_col], docs[text_col])
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key"), 11) + 0.5) / F.lit(2.0**53)
    weighed = map_arrow(rows, run, f"row_key bigint, `{id_col}` {kind}, log_weight double")
    drawn = cut(weighed.withColumn("drawn", F.col("log_weight") - F.log(-F.log(uniform))))
    wanted = round(keep_share * drawn.count())
    ordered = ranked(drawn, [F.col("drawn").desc(), F.col("row_key")], "place")
    return ordered.select(id_col, "log_weight", (F.col("place") < wanted).alias("kept"), "row_key")
