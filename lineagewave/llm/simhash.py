"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A text's fingerprint has 64 bits: each is the majority vote of that bit in
the hashes of its word shingles. Texts link when their fingerprints differ in
few bits; linked texts form groups.

Finding the links needs no comparison of all pairs. The 64 bits are cut into
blocks, and every choice of untouched blocks is one way in which two close
fingerprints must agree. Distinct fingerprints are dealt out by each of these
keys; those that share a key form a shard. A BK-tree of the shard, with
children keyed by their distance to the parent, answers which earlier
fingerprints lie within the radius by following only the edges that can lead
there. The blocks left free by the key bound a shard's size (65,536 distinct
fingerprints for a radius of two), whatever the data. A shard reports one
link from each fingerprint to the first of its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lineagewave.llm.texts import row_key, signed, slices, unused_name
from lineagewave.operators.reach import weak_components
from lineagewave.session import cut, map_arrow

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCK_BITS = 8
_LOW_BIT_OF_BYTES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``.

    The eight bytes of a word count one bit each, for up to 255 hashes at a time.
    """
    if not len(hashes):
        return 0
    counts = np.zeros(64, np.int64)
    starts = np.arange(0, len(hashes), 255)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BIT_OF_BYTES, starts)
        counts[bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text; zero if it has no word.

    Only A-Z are lower-cased. A text with fewer words than a shingle counts
    as one shingle.
    """
    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(shingle_words))) if len(found) >= shingle_words else [found]
    return majority_bits(np.array([xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], np.uint64))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(row_key, <id_col>, bits)`` of every row, with the fingerprint as a signed bigint."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in part.column(2).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), signed(bits)], ["row_key", id_col, "bits"])

    rows = docs.select(row_key(docs, id_col, text_col).alias("row_key"), docs[id_col], docs[text_col])
    return map_arrow(rows, run, f"row_key bigint, `{id_col}` {kind}, bits bigint")


class BKTree:
    """Numbers in a tree whose edges carry the Hamming distance of child and parent."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        node, children = self.root
        while (d := (node ^ value).bit_count()) in children:
            node, children = children[d]
        if d:
            children[d] = (value, {})

    def within(self, value: int, radius: int) -> list[int]:
        """The numbers at most ``radius`` bits from ``value``."""
        found, left = [], [self.root]
        while left:
            node, children = left.pop()
            d = (node ^ value).bit_count()
            if d <= radius:
                found.append(node)
            left += [child for edge, child in children.items() if d - radius <= edge <= d + radius]
        return found


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join each number of a shard to the first of its group."""
    tree, leader = BKTree(values[0]), {values[0]: values[0]}

    def first(x: int) -> int:
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        return x

    for value in values[1:]:
        leader[value] = value
        for near in tree.within(value, radius):
            leader[first(near)] = first(value)
        tree.add(value)
    return ((v, f) for v in values if (f := first(v)) != v)


def links(distinct_bits: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """``(src, dst)`` links that connect all fingerprints at most ``radius`` bits apart.

    ``distinct_bits`` has each fingerprint once in ``bits``. Radius zero gives no link.
    """
    blocks = 64 // BLOCK_BITS
    if not 0 <= radius < blocks:
        raise ValueError(f"radius must be from 0 to {blocks - 1}")
    ones = (1 << BLOCK_BITS) - 1
    keys = []
    for way, free in enumerate(combinations(range(blocks), radius)):
        mask = (1 << 64) - 1 - sum(ones << (BLOCK_BITS * b) for b in free)
        keys.append(F.struct(F.lit(way).alias("way"), F.col("bits").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("same")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("src", pa.int64()), ("dst", pa.int64())])

        def shards(way: np.ndarray, same: np.ndarray, bits: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
            out = [
                pair
                for lo, hi in zip(ends[:-1], ends[1:])
                if hi - lo > 1
                for pair in shard_links(bits[lo:hi].tolist(), radius)
            ]
            pairs = np.array(out, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)

        rest = [np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.uint64)]
        for batch in batches:
            own = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)]
            way, same, bits = (np.concatenate(x) for x in zip(rest, own))
            starts = np.flatnonzero((np.diff(way) != 0) | (np.diff(same) != 0)) + 1
            ends = np.concatenate([[0], starts])
            yield shards(way, same, bits, ends)
            rest = [way[ends[-1] :], same[ends[-1] :], bits[ends[-1] :]]  # the last shard may go on
        if len(rest[2]):
            yield shards(*rest, np.array([0, len(rest[2])]))

    dealt = distinct_bits.select(F.explode(F.array(*keys)).alias("key"), "bits").select("key.way", "key.same", "bits")
    shards_in_order = dealt.repartition("way", "same").sortWithinPartitions("way", "same", "bits")
    return map_arrow(shards_in_order, run, "src bigint, dst bigint").distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group the rows of ``docs`` whose fingerprints link, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal
    digits), ``component_id`` (the smallest id of the group), ``row_key`` and
    ``stays``, true for the row with the smallest id of each group.

    Null, empty and blank texts have fingerprint zero and group together. A
    row without an id belongs to its group, but ``component_id`` is null only
    if no row of the group has an id. Exact repeats of a row all have the
    same ``stays``. An empty table gives an empty result.
    """
    seen = cut(fingerprints(docs, id_col, text_col, shingle_words))
    order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col("row_key").alias("key"))
    firsts = cut(seen.groupBy("bits").agg(F.min(order).alias("first")))
    groups = weak_components(links(firsts.select("bits"), max_bits)).select(F.col("id").alias("bits"), "component")
    joined = groups.join(firsts, "bits")
    smallest = joined.groupBy("component").agg(F.min("first").alias("group_first"))
    grouped = joined.join(smallest, "component").select("bits", "group_first")
    # Cut, so that Spark can split the rows of a fingerprint that very many documents share.
    group_of = cut(firsts.join(grouped, "bits", "left").select("bits", F.coalesce("group_first", "first").alias("first")))
    return seen.join(group_of, "bits").select(
        id_col,
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.col("first.id").alias("component_id"),
        "row_key",
        (F.col("row_key") == F.col("first.key")).alias("stays"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Takes the options of ``near_duplicates`` and returns the columns of ``docs``.
    """
    key = unused_name(docs, "row_key")
    stays = near_duplicates(docs, id_col, text_col, **options).where("stays").select(F.col("row_key").alias(key)).distinct()
    keyed = docs.withColumn(key, row_key(docs, id_col, text_col))
    return keyed.join(stays, key, "left_semi").dropDuplicates([key]).drop(key)
