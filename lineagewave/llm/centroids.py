"""Group vectors around centroids, with an exact search that drops centroids early.

Vectors are scaled to integers, so every sum and distance is exact and results
don't depend on how the rows are spread. The search for the nearest centroid
works on Walsh-Hadamard coefficients. The transform keeps distances up to a
constant factor and moves most of a smooth difference into the first, coarse
coefficients. Differences are added up from coarse to fine, and a centroid
whose partial sum is already beyond the full distance of another one is out.

Tasks return one row of sums for each centroid. Only these meet, so neither a
large cluster nor a vector with very many copies loads one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagewave.session import cut, map_arrow

SCALE = 64
#: Scaled components from here on are refused, as their distances pass 64 bits.
TOO_LARGE = 1 << 27
#: Up to this size, 64-bit arithmetic is exact; beyond it, Python's integers are used.
FAST = 1 << 20
SLICE_ROWS = 4096


@lru_cache
def coarse_first(size: int) -> np.ndarray:
    """Order of the transform's coefficients by the sign changes of their patterns."""
    i = np.arange(size)
    signs = np.bitwise_count(i[:, None] & i) & 1
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(1))


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of integer rows whose length is a power of two, coarse ones first."""
    size, half = vectors.shape[1], 1
    while half < size:
        pairs = vectors.reshape(len(vectors), size // half // 2, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        vectors = np.stack([a + b, a - b], axis=2).reshape(len(vectors), size)
        half *= 2
    return vectors[:, coarse_first(size)]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid; of equally near ones the first."""
    size = vectors.shape[1]
    if not len(vectors):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) > FAST:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    x, c = transform(vectors), transform(centroids)
    done = max(1, size // 16)
    coarse = ((x[:, None, :done] - c[:, :done]) ** 2).sum(2)
    bound = ((x - c[coarse.argmin(1)]) ** 2).sum(1)
    row, number = np.nonzero(coarse <= bound[:, None])
    total = coarse[row, number]
    while done < size:
        total = total + ((x[row, done : 2 * done] - c[number, done : 2 * done]) ** 2).sum(1)
        near = (total <= bound[row]).astype(bool)
        row, number, total = row[near], number[near], total[near]
        done *= 2
    distance = (total // size).astype(np.int64)
    order = np.lexsort((number, distance, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return number[first], distance[first]


def _usable(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and scaled vectors of the rows that have a whole vector."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            part = part.filter(pc.equal(pc.list_value_length(part.column(1)), size))
            x = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
            x = np.floor(SCALE * x)
            good = (np.abs(x) < TOO_LARGE).all(1)
            yield part.column(0).filter(pa.array(good)), x[good].astype(np.int64)


def _first_centroids(vectors: DataFrame, k: int, size: int, seed: int) -> np.ndarray:
    id_col = vectors.columns[0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _usable(batches, size):
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * size), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([ids, lists], ["id", "vector"])

    usable = map_arrow(vectors, run, f"id {vectors.schema[id_col].dataType.simpleString()}, vector array<bigint>")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r.vector for r in first], np.int64).reshape(-1, size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the floored mean of their vectors; those without vectors stay."""
    k, size = centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for _, x in _usable(batches, size):
            number, _ = nearest(x, centroids)
            counts += np.bincount(number, minlength=k)
            for i in np.unique(number):
                sums[i] += x[number == i].sum(0)
        columns = [np.arange(k), counts, *sums.T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "n", *map(str, range(size))])

    names = [str(i) for i in range(size)]
    parts = map_arrow(vectors, run, ", ".join(f"`{c}` bigint" for c in ["cluster", "n", *names]))
    totals = parts.groupBy("cluster").agg(*[F.sum(c) for c in ["n", *names]]).collect()
    moved = centroids.copy()
    for cluster, n, *sums in totals:
        if n:
            moved[cluster] = [s // n for s in sums]
    return moved


def cluster(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    size: int = 64,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Group the vectors of ``size`` components (a power of two) around ``k`` centroids.

    Components are multiplied by ``SCALE`` and rounded down. The centroids start
    as the vectors with the smallest hashes of seed and id and move ``rounds``
    times to the mean of their vectors.

    Returns ``(<id_col>, cluster, distance)``, with the squared distance of the
    scaled vector, and ``(cluster, centroid, n, inertia)`` for every centroid.
    Null vectors, and those with another length or with a component that is
    null, infinite or beyond two million, are in no cluster. Repeated rows count
    as often as they occur. A row without an id starts a centroid only if others
    don't suffice. With fewer than ``k`` usable vectors there are fewer centroids.
    """
    rows = vectors.select(vectors[id_col], vectors[vector_col])
    kind = rows.schema[id_col].dataType.simpleString()
    centroids = _first_centroids(rows, k, size, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _usable(batches, size):
            number, distance = nearest(x, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    found = cut(map_arrow(rows, run, f"id {kind}, cluster int, distance bigint"))
    places = vectors.sparkSession.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<bigint>")
    sizes = found.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.try_sum("distance").alias("inertia"))
    summary = places.join(F.broadcast(sizes), "cluster", "left").fillna(0, ["n", "inertia"])
    return found.withColumnRenamed("id", id_col), summary
