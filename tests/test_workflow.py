"""Monthly changes of the reduced graph on a small export log made up for the test."""

import base64
from datetime import UTC, datetime

import pytest

from lineagewave.jobs import exports
from lineagewave.operators.reach import CyclicGraphError


def write_tables(spark, folder, log):
    rows = [(f"/w/{name}", text if text is None else base64.b64encode(text.encode()).decode(), at) for name, text, at in log]
    tables = {
        "exports": (rows, "path string, content string, exported_at timestamp"),
        "catalog_listing": ([("c", "s", t) for t in "abcd"], "table_catalog string, table_schema string, table_name string"),
        "target_rules": ([(1, "/w/", "c.s.")], "priority int, needle string, prefix string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")


def reads(*tables):
    return "\n".join(f"SELECT * FROM c.s.{t}" for t in tables)


def test_changes_follow_the_reduced_graph(spark, scratch):
    def at(month, day=5):
        return datetime(2026, month, day, tzinfo=UTC)

    log = [
        ("b", reads("a"), at(1)),
        ("c", reads("a"), at(1)),
        ("c", reads("a"), at(1)),  # a repeated row
        ("c", reads("a", "b"), at(2)),  # a -> c is now implied
        ("c", None, at(2, 9)),  # does not decode
        ("b", "x = 1", at(4)),  # a -> b goes, a -> c is needed again
        ("c", "x = 1", at(5, 20)),
        ("c", reads("d"), at(5, 2)),  # older than the row before
    ]
    write_tables(spark, scratch, log)
    got = exports.workflow_changes(spark, scratch, f"{scratch}/out").collect()
    a, b, c = "c.s.a", "c.s.b", "c.s.c"
    assert sorted((r.month.month, r.change, r.src, r.dst) for r in got) == [
        (1, "added", a, b),
        (1, "added", a, c),
        (2, "added", b, c),
        (2, "removed", a, c),
        (4, "added", a, c),
        (4, "removed", a, b),
        (5, "removed", a, c),
        (5, "removed", b, c),
    ]
    assert spark.read.parquet(f"{scratch}/out/edges").count() == 0


def test_a_cyclic_month_is_refused(spark, scratch):
    when = datetime(2026, 3, 1, tzinfo=UTC)
    write_tables(spark, scratch, [("a", reads("b"), when), ("b", reads("a"), when)])
    with pytest.raises(CyclicGraphError) as error:
        exports.workflow_changes(spark, scratch)
    assert error.value.sample == ["c.s.a", "c.s.b"]
