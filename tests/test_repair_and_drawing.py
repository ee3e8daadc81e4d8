"""Breaking cycles of a task list, and drawing a graph."""

import os
import random
import xml.etree.ElementTree as ET
from lineagewave.plans.notebook_graph import drawing
from lineagewave.sources.sinks import write_svg


def reachable(edges):
    after = {}
    for s, d in edges:
        after.setdefault(s, set()).add(d)
    reach = {}
    for start in after:
        seen, todo = set(), list(after[start])
        while todo:
            v = todo.pop()
            if v not in seen:
                seen.add(v)
                todo += after.get(v, ())
        reach[start] = seen
    return lambda s, d: d in reach.get(s, ())


def test_picture_of_a_reduced_graph(spark, scratch):
    odd = '<a & "b">'
    edges = [("r", odd), (odd, "c"), ("r", "c"), ("r", "d"), ("\x01", "d")]
    shapes = drawing(spark.createDataFrame(edges, "src string, dst string"))
    write_svg(shapes, f"{scratch}/svg")
    rows = shapes.collect()
    nodes = {r.src: r for r in rows if r.kind == "node"}
    assert {k: r.degree for k, r in nodes.items()} == {"r": 2, odd: 2, "c": 1, "d": 2, "\x01": 1}
    assert len({(r.x1, r.y1) for r in nodes.values()}) == len(nodes)
    assert 0 < nodes["c"].radius < nodes["r"].radius == nodes["d"].radius
    lines = [r for r in rows if r.kind == "edge"]
    assert {(r.src, r.dst) for r in lines} == set(edges) - {("r", "c")}
    assert all((r.x1, r.y1, r.x2, r.y2) == (nodes[r.src].x1, nodes[r.src].y1, nodes[r.dst].x1, nodes[r.dst].y1) for r in lines)
    parts = sorted(f for f in os.listdir(f"{scratch}/svg") if f.startswith("part-"))
    document = ET.fromstring("".join(open(f"{scratch}/svg/{f}", encoding="utf-8").read() for f in parts).encode())
    space = "{http://www.w3.org/2000/svg}"
    assert {t.text for t in document.iter(f"{space}title")} == {"r", odd, "c", "d", "�"}
    assert len(document.findall(f"{space}line")) == 4
