"""Blocks of a graph: parts that can be searched each on its own, many in a task.

No path leads through a vertex without predecessors, such as a job that starts
many workflows. So the edges into vertices that are connected without such roots
hold every path that ends at one of these vertices. They form a block. A
scheduler's graph has very many small blocks. They are found and dealt out by
Spark, and a task then searches blocks of like size side by side. Blocks
of more than :data:`BLOCK_EDGES` edges are left to loops over the whole cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagewave.session import SHUFFLED_ROWS, enough_partitions, map_arrow, partitions_for, store_observed

#: Most edges of a block that is searched in one task. A search holds a bit for each pair of vertices.
BLOCK_EDGES = 10_000
#: Words of 64 bits for the blocks that are searched side by side, and bits that are listed as pairs at once.
WORDS_AT_ONCE, LISTED_AT_ONCE = 2_000_000, 2_000_000


def split_blocks(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Deal simple ``edges`` out into small blocks ``(block, src, dst)`` and the edges of all large ones, if any.

    Vertices are known by a hash of their ids here. Two with the same hash only
    join their blocks. First every vertex with predecessors goes over to its least
    successor, if it has any. In each later round it goes over to the least one among
    itself and its neighbours, which leaves half of them or fewer. A graph no
    larger than a block may be is one block.
    """
    spark, n = edges.sparkSession, edges.count()
    if n <= BLOCK_EDGES:
        return edges.select(F.lit(0).alias("block"), "src", "dst").coalesce(1), None
    rows = {"rows": F.count(F.lit(1))}
    partitions = max(partitions_for(spark, n), -(-n // SHUFFLED_ROWS))
    with enough_partitions(spark, 2 * n):
        links = edges.select(F.xxhash64("src").alias("a"), F.xxhash64("dst").alias("b"))
        onwards = F.struct(F.col("a").alias("vertex"), F.col("b").alias("near"), F.lit(0).alias("into"))
        arriving = F.struct(F.col("b").alias("vertex"), F.lit(None).cast("bigint").alias("near"), F.lit(1).alias("into"))
        least = links.select(F.explode(F.array(onwards, arriving)).alias("link")).groupBy("link.vertex")
        least = least.agg(F.min("link.near").alias("near"), F.sum("link.into").alias("edges")).where("edges > 0")
        steps = [store_observed(least.select("vertex", F.coalesce("near", "vertex").alias("block"), "edges"), "least", **rows)[0]]
        links, seen = store_observed(_moved(links, steps[0]), "links", **rows)
        while seen["rows"]:
            both = F.array(*[F.struct(F.col(v).alias("vertex"), F.col(near).alias("near")) for v, near in ("ab", "ba")])
            near = links.select(F.explode(both).alias("link")).select("link.*")
            least = near.groupBy("vertex").agg(F.min("near").alias("near")).select("vertex", F.least("vertex", "near").alias("block"))
            steps.append(store_observed(least, "least", **rows)[0])
            links, seen = store_observed(_moved(links, steps[-1]).distinct(), "links", **rows)
        while len(steps) > 1:
            further = steps.pop().select(F.col("vertex").alias("block"), F.col("block").alias("further"))
            steps[-1] = steps[-1].join(further, "block", "left").withColumn("block", F.coalesce("further", "block")).drop("further")
        placed, _ = store_observed(steps[0], "blocks", **rows)
        sizes = placed.groupBy("block").agg(F.sum("edges").alias("n")).where(F.col("n") > BLOCK_EDGES)
        large, seen = store_observed(sizes.select("block"), "large", **rows)

    def edges_of(vertices: DataFrame) -> DataFrame:
        own = F.xxhash64("dst")
        vertices = vertices.select("vertex", "block").repartition(partitions, "vertex")
        return edges.repartition(partitions, own).join(vertices, own == F.col("vertex")).select("block", "src", "dst")

    if not seen["rows"]:
        return edges_of(placed).repartition(partitions, "block"), None
    small, left = (edges_of(placed.join(F.broadcast(large), "block", how)) for how in ("left_anti", "left_semi"))
    return small.repartition(partitions, "block"), left.select("src", "dst")


def _moved(links: DataFrame, step: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the vertices that their ends go over to; those with an end that is not in ``step`` are gone.

    The second join sorts, so that what it leaves takes less room.
    """
    for end, how in (("a", "shuffle_hash"), ("b", "merge")):
        to = step.select(F.col("vertex").alias(end), F.col("block").alias(f"to_{end}"))
        links = links.join(to.hint(how), end)
    return links.where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))


class Blocks:
    """Blocks of like size, searched side by side: all their vertices, by block, with their levels.

    ``ids`` are the vertices' ids; ``src`` and ``dst`` give each edge's ends as places
    among them. Vertices on or below a cycle have the level -1.
    """

    def __init__(self, block: np.ndarray, src: np.ndarray, dst: np.ndarray, names: pa.Array):
        keys, ends = np.unique(np.concatenate([block, block]) * len(names) + np.concatenate([src, dst]), return_inverse=True)
        own, name = np.divmod(keys, len(names))
        self.ids, self.first = names.take(pa.array(name)), np.searchsorted(own, own)
        place = np.arange(len(own)) - self.first
        self.word, self.bit = place >> 6, np.uint64(1) << (place & 63).astype(np.uint64)
        src, dst = ends[: len(src)], ends[len(src) :]
        self.level = self._levels(src, dst)
        order = np.lexsort((dst, self.level[dst]))
        self.src, self.dst = src[order], dst[order]

    def _levels(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        n = len(self.ids)
        level, need, fan = np.full(n, -1), np.bincount(dst, minlength=n), np.bincount(src, minlength=n)
        after, start = dst[np.argsort(src, kind="stable")], np.cumsum(fan) - fan
        layer, k = np.flatnonzero(need == 0), 0
        while len(layer):
            level[layer] = k
            fans = fan[layer]
            reached = after[np.repeat(start[layer] - np.cumsum(fans) + fans, fans) + np.arange(fans.sum())]
            reached, got = np.unique(reached, return_counts=True)
            need[reached] -= got
            layer, k = reached[need[reached] == 0], k + 1
        return level

    def _merged(self, bits: np.ndarray, edges: slice, own: bool) -> tuple[np.ndarray, np.ndarray]:
        """The targets of some edges and, for each, the bits of all its predecessors there, with their ``own`` ones or not."""
        src, dst = self.src[edges], self.dst[edges]
        found = bits[src]
        if own:
            found[np.arange(len(src)), self.word[src]] |= self.bit[src]
        first = np.flatnonzero(np.diff(dst, prepend=-1))
        return first, np.bitwise_or.reduceat(found, first, axis=0)

    def ancestors(self, cycles: bool = True) -> np.ndarray:
        """A row of bits for each vertex, one for each vertex of its block that leads to it; ``cycles``: also on and below cycles."""
        bits = np.zeros((len(self.ids), self.word.max() + 1), np.uint64)
        bounds = np.append(np.flatnonzero(np.diff(self.level[self.dst], prepend=-2)), len(self.dst))
        parts = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
        again = parts.pop(0) if self.level[self.dst[0]] < 0 else None
        for part in parts:
            first, found = self._merged(bits, part, True)
            bits[self.dst[part][first]] = found
        while again and cycles:
            first, found = self._merged(bits, again, True)
            into = self.dst[again][first]
            cycles = not np.array_equal(bits[into], found)
            bits[into] = found
        return bits

    def levels(self) -> Iterator[tuple]:
        yield self.ids, pa.array(self.level, pa.int32(), mask=self.level < 0)

    def _pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bits = self.ancestors()
        step = max(1, LISTED_AT_ONCE // (64 * bits.shape[1]))
        for a in range(0, len(bits), step):
            below, place = np.nonzero(np.unpackbits(bits[a : a + step].view(np.uint8), axis=1, bitorder="little"))
            below += a
            yield self.first[below] + place, below

    def pairs(self) -> Iterator[tuple]:
        for above, below in self._pairs():
            yield self.ids.take(pa.array(above)), self.ids.take(pa.array(below))

    def implied(self) -> Iterator[tuple]:
        """Every edge, and whether a longer path implies it; null for edges to vertices without a level."""
        first, beyond = self._merged(self.ancestors(cycles=False), slice(None), False)
        target = np.repeat(np.arange(len(first)), np.diff(first, append=len(self.dst)))
        implied = beyond[target, self.word[self.src]] & self.bit[self.src] != 0
        yield self.ids.take(pa.array(self.src)), self.ids.take(pa.array(self.dst)), pa.array(implied, mask=self.level[self.dst] < 0)

    def counts(self) -> Iterator[tuple]:
        """Every vertex with the numbers of its descendants and ancestors, without itself."""
        n = len(self.ids)
        counts = np.zeros((2, n), np.int64)
        for above, below in self._pairs():
            others = above != below
            counts += [np.bincount(ends[others], minlength=n) for ends in (above, below)]
        yield self.ids, *map(pa.array, counts)


def side_by_side(edges: pa.Table) -> Iterator[Blocks]:
    """All blocks of a table, in groups of like size whose bits fit in memory."""
    ends = pa.concat_arrays([*edges["src"].chunks, *edges["dst"].chunks]).dictionary_encode()
    src, dst = np.split(ends.indices.to_numpy().astype(np.int64), 2)
    _, block, size = np.unique(edges["block"].to_numpy(), return_inverse=True, return_counts=True)
    by_size = np.argsort(size, kind="stable")
    rank = np.empty_like(by_size)
    rank[by_size] = np.arange(len(by_size))
    order, size = np.argsort(rank[block], kind="stable"), size[by_size]
    groups = np.stack([np.frexp(size)[1], np.cumsum(size * (size // 64 + 1)) // WORDS_AT_ONCE])
    last = np.flatnonzero(np.append(np.diff(groups).any(axis=0), True))
    bounds = np.append(0, np.cumsum(size)[last])
    for a, b in zip(bounds, bounds[1:]):
        part = order[a:b]
        yield Blocks(rank[block[part]], src[part], dst[part], ends.dictionary)


def search_blocks(small: DataFrame, search: Callable[[Blocks], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``search`` finds in the small blocks; ``ID`` in ``schema`` stands for the type of the ids.

    A task reads all blocks of its partition, which are many but small.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            for blocks in side_by_side(pa.Table.from_batches(batches)):
                for columns in search(blocks):
                    yield pa.RecordBatch.from_arrays(list(columns), names)

    return map_arrow(small, run, schema.replace("ID", small.schema["src"].dataType.simpleString()))
