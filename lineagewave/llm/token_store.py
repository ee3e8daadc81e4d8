"""Token ids of whole documents in Parquet files.

A store is a folder of Parquet files with one row per document, as a rule in
ascending id order: ``shard`` (the file's number), ``offset`` (tokens of the file
before the document), the document id, ``n_tokens`` and the list ``ids``.
Token ids repeat, so they are dictionary-encoded; ids and offsets rise, so
they are delta-encoded. Small pages with Parquet's page index let a reader
that filters on the document id, or that asks for counts only, skip the rest.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lineagewave.llm.texts import slices
from lineagewave.session import map_arrow

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1_000
#: Words remembered in each of two generations.
REMEMBERED_WORDS = 250_000
#: Texts encoded together.
ENCODED_ROWS = 1024

#: Words of byte-level tokenizers: contractions, letters, digits, other signs, and space.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE = r"[\s\v\x{85}\p{Z}]"
#: Such tokenizers write a byte as its Latin-1 character if that is visible, and the others from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _VISIBLE))}


class Recent(dict):
    """A dict that computes missing values and forgets those not asked for lately."""

    def __init__(self, compute, limit: int = REMEMBERED_WORDS):
        self.compute, self.limit, self.old = compute, limit, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.limit:
            self.old = self.copy()
            self.clear()
        value = self[key] = self.old.get(key) or self.compute(key)
        return value


class TextEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word only once while remembered.

    Such tokenizers put a space with the word after it, so no token crosses a
    cut before a space between two words. Many texts are cut there at a time,
    and the ids of their distinct pieces are put together by array operations.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Texts with special tokens, wide space, or space at an end are encoded whole.
        self.uneven = "|".join([f"{_SPACE}{_SPACE}", f"^{_SPACE}", f"{_SPACE}$", *special])
        self.tokenize = self.tokenizer.model.tokenize
        self.space = chr(BYTE_LETTERS[32])
        self.words = Recent(self._word)
        self.pieces = Recent(self._spaced)

    def _word(self, word: str) -> bytes:
        plain = word.isascii() and word.isprintable()
        letters = word.replace(" ", self.space) if plain else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [t.id for t in self.tokenize(letters)]).tobytes()

    def _spaced(self, piece: str) -> bytes:
        """Ids of a piece with the space before it."""
        if piece.isalpha():
            return self._word(f" {piece}")
        first, *others = _WORDS.findall(f" {piece}")
        start = self.pieces[first[1:]] if first[1:].isalpha() else self.words[first]
        return start + b"".join([self.words[w] for w in others])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        uneven = pc.match_substring_regex(pa.array(texts, pa.large_string()), self.uneven).to_pylist()
        even = [bool(t) and not u for t, u in zip(texts, uneven)]
        found = iter(self._encode_even([t for t, e in zip(texts, even) if e]))
        return [next(found) if e else self._whole(t) for t, e in zip(texts, even)]

    def _whole(self, text: str | None) -> bytes:
        return array("I", self.tokenizer.encode(text or "", add_special_tokens=False).ids).tobytes()

    def _encode_even(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        starts, pieces = cut.offsets.to_numpy()[:-1], cut.flatten().dictionary_encode()
        # The first piece of a text has no space before it, so it gets an entry of its own.
        ids = [self.pieces[p] for p in pieces.dictionary.to_pylist()]
        entries = pieces.indices.to_numpy().copy()
        entries[starts] = np.arange(len(ids), len(ids) + len(texts))
        ids += [b"".join([self.words[w] for w in _WORDS.findall(t.partition(" ")[0])]) for t in texts]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        lengths = sizes[entries]
        ends = np.cumsum(lengths)
        places = np.repeat((np.cumsum(sizes) - sizes)[entries] - (ends - lengths), lengths) + np.arange(ends[-1])
        tokens = np.frombuffer(b"".join(ids), "<u4")[places]
        bounds = [0, *ends[starts[1:] - 1].tolist(), len(tokens)]
        return [tokens[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this process, which later tasks find with its memory."""
    return TextEncoder(tokenizer_json)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    by_id: bool = True,
) -> None:
    """Encode every text of ``docs`` and write the ids to a new store at ``path``.

    Documents are sorted by id, or, without ``by_id``, keep the order of their
    rows, as a shuffled training mixture needs it.

    ``end_id`` follows the tokens of each document. A null or empty text has
    only that. Rows without an id come first; rows with equal ids stay
    together in no set order. An empty table gives a store without rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["shard", "offset", id_col, "n_tokens", "ids"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        shard, before = TaskContext.get().partitionId(), 0
        for part in slices(batches, ENCODED_ROWS):
            found = [ids + end for ids in encoder.encode(part.column(1).to_pylist())]
            ends = np.cumsum([0] + [len(x) // 4 for x in found])
            ids = pa.array(np.frombuffer(b"".join(found), "<u4").astype(np.int32))
            columns = [
                pa.array(np.full(len(found), shard, np.int32)),
                pa.array(before + ends[:-1]),
                part.column(0),
                pa.array(np.diff(ends)),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids),
            ]
            before += int(ends[-1])
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(id_col, text_col)
    in_order = rows.repartitionByRange(id_col).sortWithinPartitions(id_col) if by_id else rows
    (
        map_arrow(in_order, run, f"shard int, offset bigint, `{id_col}` {kind}, n_tokens bigint, ids array<int>")
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .option(f"parquet.enable.dictionary#{id_col}", "false")
        .option("parquet.enable.dictionary#offset", "false")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """A store's documents with ``start``, the number of tokens of all documents before each.

    Columns: the document id, ``start``, ``n_tokens`` and ``ids``; a query
    that selects only some of them reads only those.
    """
    rows = spark.read.parquet(path)
    id_col = rows.columns[2]
    # One row for each file, so its size follows the number of write tasks.
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("in_shard"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("in_shard").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "shard").select(
        id_col, (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    others = [c for c in tokens.columns if c != "ids"]
    kinds = ", ".join(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in others)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(others))
            raw = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            ends = (4 * lists.offsets.to_numpy().astype(np.int64)).tolist()
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*others, "ids_crc32"])

    return map_arrow(tokens.select(*others, "ids"), run, f"{kinds}, ids_crc32 bigint")
