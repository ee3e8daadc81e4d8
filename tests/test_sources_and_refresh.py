"""Awkward names in sources and texts, and refreshes that go on from a saved state."""

import base64
import os
from datetime import datetime

from pyspark.sql import functions as F

from lineagewave.jobs.exports import refresh_dependencies
from lineagewave.operators import extract, variables


def test_names_with_dollar_signs_are_filled_in(spark):
    source = (
        'dbutils.widgets.text("a$b", "cat")\ndbutils.widgets.text("k", "fin")\n'
        "SELECT * FROM {a$b}.t JOIN ${a$b}.u JOIN ${k}.{a$b}.v JOIN ${gone}.{k}.w"
    )
    nb = spark.createDataFrame([("/n", source)], "path string, source string")
    got = {r["resolved"] for r in variables.substitute_refs(variables.scan_notebooks(nb)).collect()}
    assert got == {"cat.t", "cat.u", "fin.cat.v", "${gone}.fin.w"}


def test_references_are_searched_once_in_the_plan(spark):
    nb = spark.createDataFrame([("/n", "SELECT 1 FROM a.b.c")], "path string, source string")
    plan = extract.split_blocks(nb)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("COMMAND") == 1


def test_refresh_goes_on_from_its_last_version(spark, scratch):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")

    def export(path, source, day):
        return (path, base64.b64encode(source.encode()).decode(), datetime(2026, 1, day))

    table("notebooks", [("/ws/t3", "SELECT * FROM c.s.t1"), ("/ws/t4", "SELECT * FROM c.s.t1")], "path string, source string")
    table("target_rules", [(1, "/ws/", "c.s.")], "priority int, needle string, prefix string")
    table("catalog_listing", [("c", "s", f"t{i}") for i in range(1, 5)], "table_catalog string, table_schema string, table_name string")
    kind = "path string, content string, exported_at timestamp"
    state = f"{scratch}/state"
    table("exports", [export("/ws/t3", "SELECT * FROM c.s.t2", 1)], kind)
    refresh_dependencies(spark, scratch, state)
    table("exports", [export("/ws/t4", "SELECT * FROM c.s.t3", 2)], kind)
    # A run that stopped before its commit leaves files that no version names.
    spark.range(1).write.parquet(f"{state}/deps/stopped")
    rows = refresh_dependencies(spark, scratch, state).where(F.col("src").isNotNull())
    assert {(r["src"], r["dst"]) for r in rows.collect()} == {("c.s.t2", "c.s.t3"), ("c.s.t3", "c.s.t4")}
