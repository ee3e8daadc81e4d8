"""Centroid clustering against a plain version with Python's integers."""

import hashlib
import math

import numpy as np
import pytest

from lineagewave.llm.centroids import cluster, nearest, transform


def test_transform_keeps_distances_up_to_its_length():
    x = np.random.default_rng(1).integers(-500, 500, (40, 64))
    assert ((transform(x)[:20] - transform(x)[20:]) ** 2).sum(1).tolist() == (64 * ((x[:20] - x[20:]) ** 2).sum(1)).tolist()
    assert not transform(np.ones((1, 64), int))[0, 1:].any()


@pytest.mark.parametrize("largest", [2, 300, 1 << 26])
def test_nearest_equals_all_distances(largest):
    r = np.random.default_rng(largest)
    x, c = r.integers(-largest, largest, (300, 64)), r.integers(-largest, largest, (9, 64))
    c[7] = c[2]
    c[5] = x[0]
    every = ((x.astype(object)[:, None] - c) ** 2).sum(2)
    number, distance = nearest(x, c)
    assert number.tolist() == every.argmin(1).tolist() and distance.tolist() == every.min(1).tolist()


def plain(rows, k, rounds):
    rows = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    places = [v for _, v in sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(places))

    for _ in range(rounds):
        members = [[v for _, v in rows if closest(v)[1] == i] for i in range(len(places))]
        places = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, places)]
    return sorted((i, n, d) for i, v in rows for d, n in [closest(v)]), places


def test_clusters_equal_the_plain_version(spark):
    r = np.random.default_rng(3)
    rows = [(i, r.normal(size=64).tolist()) for i in range(60)]
    rows += [(i, rows[0][1]) for i in range(60, 90)] + [rows[1]] * 3
    odd = [(100, None), (101, []), (102, [1.0] * 63), (103, [1.0] * 63 + [None]), (104, [math.nan] * 64), (105, [math.inf] * 64), (106, [1e30] * 64)]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows + odd], "vec_id bigint, embedding array<double>, cluster int, distance string")
    found, summary = cluster(table, k=12)
    want, places = plain(rows, 12, 3)
    assert sorted(map(tuple, found.collect())) == want
    about = {s.cluster: s for s in summary.collect()}
    assert [about[i].centroid for i in range(12)] == places
    assert [(about[i].n, about[i].inertia) for i in range(12)] == [
        (sum(w[1] == i for w in want), sum(w[2] for w in want if w[1] == i)) for i in range(12)
    ]


def test_few_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    found, summary = cluster(spark.createDataFrame([(1, [0.5] * 64), (None, [0.25] * 64)], schema))
    assert {(r.vec_id, r.distance) for r in found.collect()} == {(1, 0), (None, 0)} and summary.count() == 2
    found, summary = cluster(spark.createDataFrame([(1, None)], schema))
    assert found.count() == summary.count() == 0
