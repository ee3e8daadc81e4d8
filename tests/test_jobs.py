"""Jobs over one small workspace whose results are worked out by hand."""

import base64
import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lineagewave.jobs import exports, job_graph, notebooks, runs
from lineagewave.operators.reach import CyclicGraphError

SOURCES = {
    "/ws/a": "SELECT * FROM c.s.raw",
    "/ws/b": 'dbutils.widgets.text("cat", "c")\nINSERT INTO {cat}.s.b SELECT * FROM {cat}.s.a',
    "/ws/c": "SELECT * FROM c.s.a JOIN c.s.b JOIN c.s.gone JOIN C.s.raw",
    "/ws/d": 'df.write.saveAsTable("c.s.other", mode="append")\nSELECT * FROM c.s.c',
    "/ws/e": 'dbutils.widgets.text("p", "{q}")\ndbutils.widgets.text("q", "{p}")\nSELECT * FROM c.s.a',
    "/other/x": "SELECT * FROM c.s.b",
    "/other/y": "SELECT * FROM c.s.b",
    "/ws/z": None,
}
RUNS = [
    (1, "/ws/a", 0, 10, "succeeded"),
    (1, "/ws/a", 0, 10, "succeeded"),
    (2, "/ws/a", 100, 120, "succeeded"),
    (3, "/ws/b", 5, 10, "succeeded"),
    (4, "/ws/b", 200, 205, "succeeded"),
    (5, "/ws/c", 110, 115, "failed"),
    (6, "/ws/d", 300, 301, "succeeded"),
    (7, "/ws/e", 110, 112, "succeeded"),
    (8, "/ws/e", 400, None, "running"),
    (9, "/gone", 0, 500, "succeeded"),
]


def at(second):
    return None if second is None else datetime.fromtimestamp(second, timezone.utc)


def export(path, source, second):
    return (path, base64.b64encode(source.encode()).decode(), at(second))


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


EXPORTS = "path string, content string, exported_at timestamp"


@pytest.fixture(scope="module")
def ws(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("workspace"))
    write(spark, d, "notebooks", list(SOURCES.items()), "path string, source string")
    write(spark, d, "target_rules", [(1, "/ws/", "c.s.")], "priority int, needle string, prefix string")
    tables = [("c", "s", t) for t in ("raw", "a", "b", "c", "d", "e")]
    write(spark, d, "catalog_listing", tables, "table_catalog string, table_schema string, table_name string")
    log = [(i, p, at(s), at(e), status) for i, p, s, e, status in RUNS]
    write(spark, d, "notebook_runs", log, "run_id bigint, path string, started_at timestamp, finished_at timestamp, status string")
    write(spark, d, "exports", [export("/ws/b", "SELECT 1 FROM c.s.a", 250), ("/ws/a", "no base64", at(260))], EXPORTS)
    return d


def rows(df):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(map(str, got)))
    return set(got)


def test_finish_times(spark, ws):
    assert rows(runs.schedule_with_durations(spark, ws).select("id", "run_seconds", "start_seconds", "finish_seconds")) == {
        ("c.s.raw", None, 0.0, 0.0),
        ("c.s.a", 15.0, 0.0, 15.0),
        ("c.s.b", 5.0, 15.0, 20.0),
        ("c.s.c", None, 20.0, 20.0),
        ("c.s.d", 1.0, 20.0, 21.0),
        ("c.s.e", 2.0, 15.0, 17.0),
    }


def test_early_reads(spark, ws):
    assert rows(runs.early_reads(spark, ws)) == {("c.s.a", "c.s.b", 2, 1), ("c.s.a", "c.s.c", 1, 1), ("c.s.a", "c.s.e", 1, 1)}


def test_workflow(spark, ws, scratch):
    got = {r["path"]: (r["target"], r["depends_on"]) for r in runs.notebook_workflow(spark, ws, f"{scratch}/w").collect()}
    assert got == {
        "/ws/a": ("c.s.a", []),
        "/ws/b": ("c.s.b", ["/ws/a"]),
        "/ws/c": ("c.s.c", ["/ws/b"]),
        "/ws/d": ("c.s.d", ["/ws/c"]),
        "/ws/e": ("c.s.e", ["/ws/a"]),
        "/other/x": (None, ["/ws/b"]),
        "/other/y": (None, ["/ws/b"]),
        "/ws/z": ("c.s.z", []),
    }
    lines = [line for f in os.listdir(f"{scratch}/w") if f.endswith(".json") for line in open(f"{scratch}/w/{f}")]
    assert {json.loads(line)["path"] for line in lines} == set(SOURCES)


def test_rebuild_plan(spark, ws):
    assert rows(runs.rebuild_plan(spark, ws)) == {
        ("c.s.b", "code", 0),
        ("c.s.c", "never_run", 1),
        ("c.s.d", "upstream", 2),
        ("c.s.e", "upstream", 0),
        ("c.s.z", "never_run", 0),
    }


def test_written_tables(spark, ws):
    got = rows(notebooks.written_tables(spark, ws).where("path like '/ws/%'"))
    assert got == {
        ("/ws/a", None, "c.s.a", False),
        ("/ws/b", "c.s.b", "c.s.b", True),
        ("/ws/c", None, "c.s.c", False),
        ("/ws/d", "c.s.other", "c.s.d", False),
        ("/ws/e", None, "c.s.e", False),
        ("/ws/z", None, "c.s.z", False),
    }


def test_write_statements(spark, scratch):
    source = (
        "create or replace\ttable x.y.t1(a int); Create Table If Not Exists x.y.t2 (b int)\nINSERT OVERWRITE TABLE x.y.t3 VALUES (1)\n"
        "MERGE INTO x.y.t4;\n# df.insertInto( f'x.y.t5' ) df.INSERTINTO(name) df.saveAsTable('x.y.t1')"
    )
    nb = spark.createDataFrame([("/n", source)], "path string, source string")
    assert rows(notebooks.variables.written_tables(nb)) == {("/n", f"x.y.t{i}") for i in range(1, 6)}


def test_history_is_the_same_however_the_log_is_split(spark, ws, tmp_path):
    log = [
        export("/ws/n", "SELECT * FROM c.s.a", 1),
        export("/ws/n", "SELECT * FROM c.s.a JOIN c.s.b", 2),
        export("/ws/n", "SELECT * FROM c.s.b", 3),
        ("/ws/n", "no base64", at(4)),
        export("/ws/n", "SELECT 1", 5),
        export("/ws/n", "SELECT * FROM c.s.a", 6),
        export("/m", "SELECT * FROM c.s.a", 6),
    ]
    want = {
        ("/ws/n", "c.s.a", 1, 3, "c.s.n"),
        ("/ws/n", "c.s.b", 2, 5, "c.s.n"),
        ("/ws/n", "c.s.a", 6, None, "c.s.n"),
        ("/m", "c.s.a", 6, None, None),
    }
    d = str(tmp_path)
    for name in ("target_rules", "catalog_listing"):
        os.symlink(f"{ws}/{name}.parquet", f"{d}/{name}.parquet")
    for state, parts in (("whole", [log + log[:1]]), ("split", [log[4:], log[1:3], log[:1] + log[3:5]])):
        for part in parts:
            write(spark, d, "exports", part, EXPORTS)
            got = exports.dependency_history(spark, d, f"{d}/{state}")
        assert rows(got.select("path", "upstream", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "dst")) == want


def test_reports(spark, ws):
    assert rows(notebooks.graph_counts(spark, ws)) == {(6, 6)}
    assert rows(notebooks.variable_cycles(spark, ws)) == {("/ws/e", "p"), ("/ws/e", "q")}
    assert rows(notebooks.variable_refs(spark, ws)) == {("/ws/e", "p", "q"), ("/ws/e", "q", "p")}
    assert rows(notebooks.broken_references(spark, ws)) == {("/ws/c", "c.s.gone", False), ("/ws/c", "C.s.raw", True)}
    assert rows(notebooks.unmapped_notebooks(spark, ws)) == {("/other/x", 1), ("/other/y", 1)}
    assert rows(notebooks.duplicate_sources(spark, ws)) == {("/other/x", "/other/x", 2), ("/other/y", "/other/x", 2)}
    assert rows(notebooks.component_depths(spark, ws)) == {("c.s.a", 6, 6, 5)}
    summary = notebooks.notebook_summary(spark, ws).where("path in ('/ws/c', '/ws/e', '/ws/z')")
    assert rows(summary) == {("/ws/c", "c.s.c", 0, 1, 4, 2, 0), ("/ws/e", "c.s.e", 2, 1, 1, 1, 2), ("/ws/z", "c.s.z", 0, 0, 0, 0, 0)}


def test_names_and_readers(spark, ws):
    names = rows(notebooks.notebook_names(spark, ws))
    assert names == {(path, path.rsplit("/", 1)[1]) for path in SOURCES}
    paths = spark.createDataFrame([("plain",), ("/a/b.py",), ("/a/",)], "path string")
    assert rows(notebooks.extract.notebook_names(paths)) == {("plain", "plain"), ("/a/b.py", "b.py"), ("/a/", "")}
    readers = {("/ws/c", "c.s.c"), ("/other/x", None), ("/other/y", None)}
    assert rows(notebooks.readers_of_table(spark, ws, "c.s.b").select("path", "target")) == readers
    assert rows(notebooks.unused_catalog_tables(spark, ws)) == set()


def test_reduced_notebook_graph(spark, ws, scratch):
    a, b, c, d, e = (f"c.s.{t}" for t in "abcde")
    kept = {("c.s.raw", a), (a, b), (b, c), (c, d), (a, e)}
    assert rows(notebooks.notebook_dependencies(spark, ws, f"{scratch}/raw").select("src", "dst")) == kept | {(a, c)}
    assert rows(notebooks.reduce_notebook_dependencies(spark, ws, f"{scratch}/both")) == kept
    assert rows(spark.read.parquet(f"{scratch}/both/original/edges")) == kept | {(a, c)}


def test_graph_as_two_tables(spark, scratch):
    write(spark, scratch, "job_edges", [(1, 2), (2, 3), (2, 3), (3, 3), (4, None)], "src bigint, dst bigint")
    got = rows(job_graph.export_graph_parquet(spark, scratch, f"{scratch}/graph"))
    assert rows(spark.read.parquet(f"{scratch}/graph/vertices")) == {(1,), (2,), (3,)}
    assert rows(spark.read.parquet(f"{scratch}/graph/edges")) == {(1, 2), (2, 3)}
    assert len(got) == 5


def test_reduced_graph_document_of_many_parts(spark, ws):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {tuple(r) for r in notebooks.reduced_graph_gexf(spark, ws).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    kept = {("edge", r.src, r.dst) for r in notebooks.reduce_notebook_dependencies(spark, ws).collect()}
    assert len(kept) > 1 and {r for r in got if r[0] == "edge"} == kept
    assert {src for kind, src, _ in got if kind == "node"} == {x for _, *ends in kept for x in ends}
