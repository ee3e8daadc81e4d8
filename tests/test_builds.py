"""Freshness and triggers of tables against plain-Python models, on run logs made up for the test."""

import random
from datetime import UTC, datetime, timedelta

from lineagewave.operators import runs
from lineagewave.operators.reach import spread_least
from lineagewave.operators.runs import table_freshness

START = datetime(2026, 3, 1, tzinfo=UTC)
RUNS = "run_id bigint, path string, started_at timestamp, finished_at timestamp, status string"
EDGES = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("d", "b"), ("raw", "a"), ("never", "e"), ("a", "e")]
BUILDERS = [(f"/{t}", t) for t in ("a", "b", "c", "d", "never")] + [("/a2", "a"), ("/e", "e"), ("/none", None)]


def run_log(seed):
    rng = random.Random(seed)
    log = []
    for i in range(90):
        path = rng.choice(["/a", "/a2", "/b", "/c", "/d", "/e", "/none", "/gone"])
        began = START + timedelta(hours=rng.randrange(120))
        ended = None if rng.random() < 0.1 else began + timedelta(hours=rng.randrange(6))
        log.append((i, path, began, ended, rng.choice(["succeeded"] * 4 + ["failed"])))
    return log + log[:20]


def frames(spark, log):
    return [
        spark.createDataFrame(EDGES, "src string, dst string"),
        spark.createDataFrame(log, RUNS),
        spark.createDataFrame(BUILDERS, "path string, target string"),
    ]


def freshness_model(log):
    target = dict(BUILDERS)
    good = {r for r in log if r[4] == "succeeded" and r[3] and r[3] > r[2] and target.get(r[1])}
    of = {t: sorted((r[3], r[0], r[2]) for r in good if target[r[1]] == t) for t in target.values() if t}
    known = {}

    def oldest(table, run):
        if run not in known:
            best = (run[2], table)
            for src, dst in EDGES:
                if dst == table:
                    before = [r for r in of.get(src, []) if r[0] <= run[2]]
                    best = min([best] + [oldest(src, r) for r in before[-1:]])
            known[run] = best
        return known[run]

    return {(t, runs[-1][1], runs[-1][0], *oldest(t, runs[-1])) for t, runs in of.items() if runs}


def utc(value):
    return value.astimezone(UTC)


def test_freshness(spark):
    for seed in (1, 2):
        log = run_log(seed)
        got = {(r.id, r.run_id, utc(r.built_at), utc(r.data_as_of), r.oldest_table) for r in table_freshness(*frames(spark, log)).collect()}
        assert got == freshness_model(log)
    assert table_freshness(*frames(spark, [])).count() == 0


def test_freshness_moves_only_numbers_along_the_reads(spark, monkeypatch):
    moved = []
    monkeypatch.setattr(runs, "spread_least", lambda links, labels, *how: moved.extend([links, labels]) or spread_least(links, labels, *how))
    assert table_freshness(*frames(spark, run_log(3))).count() == 5
    assert {kind for df in moved for _, kind in df.dtypes} == {"bigint"}


def triggers_model(log):
    target, out = dict(BUILDERS), set()
    done = {(target[r[1]], r[3]) for r in log if r[4] == "succeeded" and r[3] and target.get(r[1])}
    for table in {dst for _, dst in EDGES}:
        inputs = [s for s, d in EDGES if d == table and s in target.values()]
        last, number = datetime.min.replace(tzinfo=UTC), 0
        while inputs:
            later = [[at for t, at in done if t == s and at > last] for s in inputs]
            if not all(later):
                break
            last, number = max(map(min, later)), number + 1
            out.add((table, number, last))
    return out
