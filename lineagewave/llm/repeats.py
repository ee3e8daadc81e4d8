"""Remove passages that an earlier document has word for word.

A passage counts from 50 words: every run of 50 words that also occurs in a
document with a smaller id goes. Comparing all runs would shuffle a row for
every word of the corpus, so anchors find the few places that can match.

* Every document is indexed by fixed, non-overlapping blocks of 10 words.
* Rolling windows of 10 words probe that index. Of 40 successive starts only
  the first 10 need to: two documents that share 50 words have, in one of the
  41 windows of the shared run, a block of the one under a probe of the other,
  and the other way round. No shared run is missed.
* Around each hit, the runs of 50 words are compared by hash, and overlapping
  ones join up to maximal exact repeats.

All comparisons are groups by hash that are reduced to the smallest id, so a
passage that occurs in very many documents never makes pairs of them. Runs
are told apart by 64-bit hashes: with 10^12 compared runs, one in ten million
would be taken for another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagewave.llm.texts import row_key, signed, slices, window_hashes, word_codes, words
from lineagewave.session import cut, map_arrow

WINDOW_WORDS = 50
BLOCK_WORDS = 10
#: Of so many successive starts, the first BLOCK_WORDS are probed.
PROBE_PERIOD = (WINDOW_WORDS - BLOCK_WORDS + 1) // BLOCK_WORDS * BLOCK_WORDS


def _covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in the runs of ``size`` that begin at ``starts``."""
    starts = starts[starts < length]
    edges = np.zeros(length + size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges)[:length] > 0


def _anchors(rows: DataFrame, probes: bool) -> DataFrame:
    """``(hash, id, place)`` of the blocks, or of the probes, of all texts long enough to share a passage."""
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, places, counts = [], [], []
            for text in part.column("text").to_pylist():
                codes = word_codes(words(text))
                found = window_hashes(codes, BLOCK_WORDS) if len(codes) >= WINDOW_WORDS else codes[:0]
                at = np.arange(len(found), dtype=np.int32)
                at = at[at % PROBE_PERIOD < BLOCK_WORDS] if probes else at[::BLOCK_WORDS]
                hashes.append(found[at])
                places.append(at)
                counts.append(len(at))
            ids = part.column("id").take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays([signed(np.concatenate(hashes)), ids, pa.array(np.concatenate(places))], ["hash", "id", "place"])

    return map_arrow(rows.select("id", "text"), run, f"hash bigint, id {kind}, place int")


def _windows(near: DataFrame) -> DataFrame:
    """``(hash, id, key, place)`` of the passages of ``near`` that contain one of its ``hits``."""
    kind = near.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, places, counts = [], [], []
            for text, hits in zip(part.column("text").to_pylist(), part.column("hits").to_pylist()):
                found = window_hashes(word_codes(words(text)), WINDOW_WORDS)
                reach = WINDOW_WORDS - BLOCK_WORDS
                # A passage contains a hit if it begins at most ``reach`` words before it.
                at = np.flatnonzero(_covered(np.array(hits, np.int64), reach + 1, len(found) + reach)[reach:])
                hashes.append(found[at])
                places.append(at.astype(np.int32))
                counts.append(len(at))
            taken = part.select(["id", "key"]).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays([signed(np.concatenate(hashes)), *taken.columns, pa.array(np.concatenate(places))], ["hash", "id", "key", "place"])

    return map_arrow(near.select("id", "key", "text", "hits"), run, f"hash bigint, id {kind}, key bigint, place int")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the passages of every row that also occur in a row with a smaller id.

    Returns ``(<id_col>, <text_col>, starts, row_key)``, with the places of the
    words at which such passages begin, or null if there are none. All rows are
    judged on the input, not on what is left of others. Rows without an id
    neither lose text nor take it from others; rows that share an id don't
    count as each other's earlier copy. Null and short texts have no passages.
    """
    keyed = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), row_key(docs, id_col, text_col).alias("key"))
    rows = keyed.where("id is not null")
    blocks = _anchors(rows, probes=False).groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    hits = cut(
        _anchors(rows, probes=True)
        .join(blocks, "hash")
        .where("first <> id or last <> id")
        .groupBy("id")
        .agg(F.collect_set("place").alias("hits"))
    )
    windows = cut(_windows(rows.join(hits, "id")))
    shared = windows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    starts = cut(
        windows.join(shared.select("hash", "first"), "hash")
        .where("first < id")
        .groupBy("id", "key")
        .agg(F.collect_set("place").alias("starts"))
    )
    return keyed.join(starts, ["id", "key"], "left").select(
        F.col("id").alias(id_col), F.col("text").alias(text_col), "starts", F.col("key").alias("row_key")
    )


def remaining_words(text: str | None, starts: list[int] | None) -> tuple[list[bytes], int]:
    """The words outside the passages that begin at ``starts``, and the number of all words."""
    found = words(text)
    if not starts:
        return found, len(found)
    gone = _covered(np.array(starts, np.int64), WINDOW_WORDS, len(found)).tolist()
    return [w for w, g in zip(found, gone) if not g], len(found)


def remove_repeats(passages: DataFrame) -> DataFrame:
    """Take the passages found by ``repeated_passages`` out of their texts.

    Returns the id, the remaining words joined by one space, ``n_words`` of the
    original, ``n_removed`` and ``kept_sha256``, a checksum of the new text.
    """
    id_col, text_col = passages.columns[:2]
    kind = passages.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, n, removed, sums = [], [], [], []
            for text, starts in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                kept, all_words = remaining_words(text, starts)
                joined = b" ".join(kept)
                texts.append(joined.decode())
                n.append(all_words)
                removed.append(all_words - len(kept))
                sums.append(hashlib.sha256(joined).hexdigest())
            columns = [part.column(0), *map(pa.array, (texts, n, removed, sums), (pa.string(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, [id_col, text_col, "n_words", "n_removed", "kept_sha256"])

    schema = f"`{id_col}` {kind}, `{text_col}` string, n_words bigint, n_removed bigint, kept_sha256 string"
    return map_arrow(passages.select(id_col, text_col, "starts"), run, schema)
