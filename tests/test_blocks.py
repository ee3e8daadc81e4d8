"""Graph jobs that search small blocks within tasks and large ones in rounds."""

import random

import pyarrow as pa
import pytest

from lineagewave.jobs import job_graph
from lineagewave.operators import blocks, reach

#: Workflows of several sizes, all started by jobs 1 and 2.
PAIRS = sorted(
    {(root, 100 * w + 10) for root in (1, 2) for w in range(1, 7)}
    | {(100 * w + i, 100 * w + j) for w in range(1, 7) for i in range(10, 10 + 3 * w) for j in random.Random(w * 100 + i).sample(range(i + 1, i + 9), 2)}
)


def model(pairs):
    """All pairs ``(src, dst)`` with a path from one to the other."""
    out, found = {}, set()
    for s, d in pairs:
        out.setdefault(s, set()).add(d)
    for start in out:
        todo = list(out[start])
        while todo:
            v = todo.pop()
            if (start, v) not in found:
                found.add((start, v))
                todo += out.get(v, ())
    return found


REACHED = model(PAIRS)
IDS = {v for pair in PAIRS for v in pair}
IMPLIED = {(s, d) for s, d in PAIRS if any((s, p) in REACHED for p, q in PAIRS if q == d)}


def longest(v):
    return max((longest(s) + 1 for s, d in PAIRS if d == v), default=0)


@pytest.fixture(params=["one block", "small and large blocks"])
def folder(spark, tmp_path, monkeypatch, request):
    """A job graph; if it has no large blocks, no rounds may be needed."""
    spark.createDataFrame(PAIRS, "src bigint, dst bigint").write.parquet(f"{tmp_path}/job_edges.parquet")
    monkeypatch.setattr(blocks, "BLOCK_EDGES", {"one block": 10_000, "small and large blocks": 30}[request.param])
    if "large" not in request.param:
        monkeypatch.setattr(reach, "lay_out", None)
    return str(tmp_path)


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_execution_levels(spark, folder):
    assert rows(job_graph.execution_levels(spark, folder)) == {(v, longest(v)) for v in IDS}


def test_level_widths(spark, folder):
    levels = [longest(v) for v in IDS]
    assert rows(job_graph.level_widths(spark, folder)) == {(n, levels.count(n)) for n in levels}


def test_transitive_closure(spark, folder):
    assert rows(job_graph.transitive_closure(spark, folder)) == REACHED


def test_transitive_reduction(spark, folder):
    assert rows(job_graph.transitive_reduction(spark, folder)) == set(PAIRS) - IMPLIED


def test_redundant_edges(spark, folder):
    assert IMPLIED and rows(job_graph.redundant_edges(spark, folder)) == IMPLIED


def test_node_degrees(spark, folder):
    kept = set(PAIRS) - IMPLIED
    degrees = {v: (sum(d == v for _, d in kept), sum(s == v for s, _ in kept)) for v in IDS}
    assert rows(job_graph.node_degrees(spark, folder)) == {(v, i, o, i + o) for v, (i, o) in degrees.items()}


def test_descendant_counts(spark, folder):
    assert rows(job_graph.descendant_counts(spark, folder)) == {(v, sum(s == v for s, _ in REACHED), sum(d == v for _, d in REACHED)) for v in IDS}


def test_approx_descendant_counts(spark, folder):
    got = dict(rows(job_graph.approx_descendant_counts(spark, folder)))
    assert got.keys() == IDS and all(abs(n - sum(s == v for s, _ in REACHED)) <= 1 for v, n in got.items())


def searched(pairs, search, block=lambda s, d: 0):
    """Rows that a search finds in blocks given as plain tables, without Spark."""
    found = [r for group in grouped(pairs, block) for columns in search(group) for r in zip(*(c.to_pylist() for c in columns))]
    assert len(found) == len(set(found))
    return set(found)


def grouped(pairs, block):
    src, dst = zip(*pairs)
    return blocks.side_by_side(pa.table({"block": list(map(block, src, dst)), "src": src, "dst": dst}))


def test_thousands_of_blocks_are_searched_side_by_side():
    chains = [(10 * w + i, 10 * w + i + 1) for w in range(3_000) for i in range(1 + w % 5)]
    assert len(list(grouped(chains, lambda s, d: s // 10))) < 10
    assert searched(chains, blocks.Blocks.pairs, lambda s, d: s // 10) == model(chains)


@pytest.mark.parametrize("seed", range(6))
def test_blocks_with_cycles(seed):
    draw = random.Random(seed)
    pairs = sorted({tuple(draw.sample(range(90), 2)) for _ in range(100)})
    reached, ids = model(pairs), {v for pair in pairs for v in pair}
    circling = {s for s, d in reached if s == d}
    late = circling | {d for s, d in reached if s in circling}
    assert circling and searched(pairs, blocks.Blocks.pairs) == reached
    assert {v for v, level in searched(pairs, blocks.Blocks.levels) if level is None} == late
    implied = {(s, d, None if d in late else any((s, p) in reached for p, q in pairs if q == d)) for s, d in pairs}
    assert searched(pairs, blocks.Blocks.implied) == implied
    counts = {(v, sum(s == v != d for s, d in reached), sum(d == v != s for s, d in reached)) for v in ids}
    assert searched(pairs, blocks.Blocks.counts) == counts
