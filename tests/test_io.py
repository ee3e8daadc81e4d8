"""Round trips of the sources and sinks, in fresh temporary folders."""

import base64
import os
import xml.dom.minidom

from lineagewave.jobs import notebooks as nbjobs
from lineagewave.operators import graph
from lineagewave.sources import sinks


def test_gexf_round_trip_keeps_odd_ids(spark, scratch):
    # Ids with markup characters, quotes, trailing spaces and non-ASCII text, made up for the test.
    pairs = [('a<&"', "b "), ("b ", "Übersicht"), ("x'y", "a<&\"")]
    e = spark.createDataFrame(pairs, "src string, dst string")
    out = f"{scratch}/g"
    sinks.write_gexf(graph.graph_vertices(e), e, out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    doc = b"".join(open(os.path.join(out, p), "rb").read() for p in parts).decode("utf-8")
    parsed = xml.dom.minidom.parseString(doc)
    nodes = {n.getAttribute("id") for n in parsed.getElementsByTagName("node")}
    assert nodes == {x for p in pairs for x in p}
    back = sinks.read_gexf(spark, out).collect()
    assert {(r["src"], r["dst"]) for r in back if r["kind"] == "edge"} == set(pairs)


def test_gexf_of_many_parts_is_read_back(spark, scratch):
    pairs = [(f"task {i}", f"task\n{i + 1} ") for i in range(200)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        e = spark.createDataFrame(pairs, "src string, dst string")
        sinks.write_gexf(graph.graph_vertices(e), e, f"{scratch}/g")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([p for p in os.listdir(f"{scratch}/g") if p.startswith("part-")]) > 1
    back = [tuple(r) for r in sinks.read_gexf(spark, f"{scratch}/g").collect()]
    expected = [("edge", *p) for p in pairs] + [("node", x, None) for x in {x for p in pairs for x in p}]
    assert sorted(back, key=repr) == sorted(expected, key=repr)


def test_catalog_tables_on_test_tables(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    names = nbjobs.catalog_tables(spark, d)
    assert names.count() == names.distinct().count()


def test_graph_tables_round_trip(spark, scratch):
    edges = spark.createDataFrame([("a", "b"), ("a", "é c")], "src string, dst string")
    written = sinks.write_graph_parquet(graph.graph_vertices(edges), edges, f"{scratch}/g")
    again = [spark.read.parquet(f"{scratch}/g/{name}") for name in ("vertices", "edges")]
    for vertices, rows in (written, again):
        assert sorted(r.id for r in vertices.collect()) == ["a", "b", "é c"]
        assert sorted(map(tuple, rows.collect())) == [("a", "b"), ("a", "é c")]
