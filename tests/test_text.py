"""Scanning rules and variable handling on small notebooks built by the tests.

All notebook texts below are made up for the tests.
"""

from pyspark.sql import functions as F

from lineagewave.functions import text as T
from lineagewave.operators import extract, lineage, variables


def W(a, b):
    return f'dbutils.widgets.text("{a}", "{b}")'


def C(a, b):
    return f"spark.conf.set(\"{a}\", f'{b}')"


def nb(spark, *sources):
    rows = [(f"/ws/n{i}", s) for i, s in enumerate(sources)]
    return spark.createDataFrame(rows, "path string, source string")


def resolved(spark, source, seeds=False):
    sc = variables.scan_notebooks(nb(spark, source), seeds=seeds)
    return {r["name"]: (r["value"], r["status"]) for r in variables.resolve_variables(sc).collect()}


def test_readme_chain(spark):
    out = resolved(spark, "\n".join([W("v1", "value_1"), W("d", "{v1}/path/folder")]))
    assert out["d"] == ("value_1/path/folder", "ok")


def test_last_parameter_wins_and_setting_beats_widget(spark):
    out = resolved(spark, "\n".join([C("myvar", "c"), W("myvar", "a"), W("myvar", "b")]))
    assert out["myvar"][0] == "c"


def test_first_assignment_and_parameter_first(spark):
    assert resolved(spark, "\n".join([W("a", "{x}"), 'x = "1"', 'x = "2"']))["a"][0] == "1"
    assert resolved(spark, "\n".join([W("a", "{x}"), 'x = "1"', W("x", "2")]))["a"][0] == "2"


def test_widget_misses(spark):
    src = "\n".join(["dbutils.widgets.text('a', 'b')", 'dbutils.widgets.text("a", "")', 'dbutils.widgets.text("a", "b", "c")'])
    assert extract.widget_params(nb(spark, src)).count() == 0


def test_conf_misses(spark):
    src = "\n".join(["spark.conf.set(\"plain\", f'x')", 'spark.conf.set("var.a", "x")'])
    assert extract.conf_params(nb(spark, src)).count() == 0
    got = extract.conf_params(nb(spark, "spark.conf.set(\"Var.Root\", f'')")).collect()
    assert [(r["name"], r["raw_value"]) for r in got] == [("Var.Root", "")]


def test_declared_order_widgets_then_settings(spark):
    src = "\n".join([C("var.a", "1"), W("w", "2")])
    got = [(r["pos"], r["kind"], r["name"]) for r in extract.declared_params(nb(spark, src)).orderBy("pos").collect()]
    assert got == [(0, "widget", "w"), (1, "conf", "var.a")]


def test_assignments_split_on_semicolon_and_strip_quotes(spark):
    src = "x = 1; y = 2\nz = f'conf'\nw = \"q\" # note\r\n"
    got = {r["name"]: r["raw_value"] for r in extract.assignments(nb(spark, src)).collect()}
    assert got["x"] == "1" and got["y"] == "2"
    assert got["z"] == "conf"
    assert got["w"] == 'q" # note\r'


def test_blocks_and_refs(spark):
    src = "FROM\n-- c.s.t\n# COMMAND ----------\nwhere valid_from c.s.t"
    blocks = [r["text"] for r in extract.split_blocks(nb(spark, src)).orderBy("block_no").collect()]
    assert blocks == ["FROM", " c.s.t\n", "\nwhere valid_from c.s.t"]
    refs = {(r["block_no"], r["clause"], r["token"]) for r in extract.extract_refs(nb(spark, src)).collect()}
    assert refs == {(2, "from", "c.s.t")}


def test_table_call_rule(spark):
    src = "spark.table(name)\nspark.read.table(\"c.s.t\")\nspark.table ( f'c.s.u' )"
    refs = [r["token"] for r in extract.extract_refs(nb(spark, src)).collect()]
    assert refs == ["c.s.u"]


def test_empty_and_null_sources(spark):
    df = nb(spark, "", None)
    blocks = extract.split_blocks(df).collect()
    assert [(r["path"], r["text"]) for r in blocks] == [("/ws/n0", "")]
    assert extract.widget_params(df).count() == 0


def test_placeholder_repeat_is_not_a_cycle(spark):
    out = resolved(spark, "\n".join([W("a", "{b}{b}"), W("b", "x")]))
    assert out["a"] == ("xx", "ok")


def test_unknown_placeholder_is_unresolved(spark):
    assert resolved(spark, W("a", "{nope}/x"))["a"] == ("{nope}/x", "unresolved")


def test_cycles_are_marked(spark):
    out = resolved(spark, "\n".join([W("a", "{b}"), W("b", "{a}"), W("c", "{a}")]))
    assert {k: v[1] for k, v in out.items()} == {"a": "cyclic", "b": "cyclic", "c": "cyclic"}
    assert out["c"][0] == "{a}"


def test_path_is_an_ordinary_name(spark):
    assert resolved(spark, "\n".join([W("path", "{root}/x"), 'root = "/r"']))["path"][0] == "/r/x"


def test_f_prefix_only_before_a_quote(spark):
    assert resolved(spark, "\n".join([W("a", "{x}"), "x = 'conf'"]))["a"][0] == "conf"


CATALOG = [("c", "s", "t")]


def upstreams(spark, source, **kw):
    cat = spark.createDataFrame(CATALOG, "table_catalog string, table_schema string, table_name string")
    ups = lineage.upstream_objects(nb(spark, source), cat, **kw)
    return sorted((r["upstream"], r["kind"]) for r in ups.collect())


def test_seeds_collect_schema_variables(spark):
    src = 'db = "c.s"\nSELECT * FROM {db}.t'
    assert upstreams(spark, src) == []
    assert upstreams(spark, src, seeds=True) == [("c.s.t", "table")]


def test_dollar_form_is_filled_first(spark):
    src = C("var.db", "c.s") + "\nSELECT * FROM ${var.db}.t"
    assert upstreams(spark, src) == [("c.s.t", "table")]
    src2 = W("db", "c.s") + "\nSELECT * FROM ${var.db}.t"
    assert upstreams(spark, src2) == [("c.s.t", "table")]


def test_trailing_punctuation_and_case(spark):
    src = "(SELECT 1 FROM c.s.t)"
    assert upstreams(spark, src) == []
    assert upstreams(spark, src, trim=True) == [("c.s.t", "table")]
    assert upstreams(spark, "FROM C.S.T") == []
    assert upstreams(spark, "FROM C.S.T", case_sensitive=False) == [("c.s.t", "table")]


def test_no_tokens_gives_no_rows(spark):
    assert upstreams(spark, "print('hello')") == []


def test_marker_sources(spark):
    assert upstreams(spark, "from delta.tables import DeltaTable") == [("delta.tables", "path")]


def test_unmapped_target_stays_null(spark):
    cat = spark.createDataFrame(CATALOG, "table_catalog string, table_schema string, table_name string")
    rules = spark.createDataFrame([(1, "stg_x", "c.stg_x."), (2, "x", "c.x.")], "priority int, needle string, prefix string")
    df = spark.createDataFrame([("/other/n1", "FROM c.s.t"), ("/ws/stg_x/n2", "FROM c.s.t")], "path string, source string")
    deps = {(r["src"], r["dst"]) for r in lineage.dependency_edges(df, cat, rules).collect()}
    assert deps == {("c.s.t", None), ("c.s.t", "c.stg_x.n2")}
    targets = {r["path"]: r["target"] for r in extract.target_tables(df, rules).collect()}
    assert targets["/ws/stg_x/n2"] == "c.stg_x.n2" and targets["/other/n1"] is None


def test_scan_plan_has_no_python_udf(spark):
    sc = variables.substitute_refs(variables.scan_notebooks(nb(spark, W("a", "b"))))
    plan = sc._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert sc.where(F.col("token").isNotNull()).count() == 0


def test_tokens_keep_every_character(spark):
    row = spark.createDataFrame([("a\uffffb.{x}.${y}.${z}",)], "t string")
    known = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(v).alias("value")) for n, v in (("x", "1{y}"), ("y", "{x}\uffff"))])
    assert row.select(T.substitute_token(F.col("t"), known)).first()[0] == "a\uffffb.1{y}.{x}\uffff.${z}"


def test_names_are_the_last_part_of_the_path(spark):
    rows = spark.createDataFrame([("/a/b c.py",), ("plain",), ("/ends/",), ("/x/é",)], "path string")
    assert [r.name for r in extract.notebook_names(rows).collect()] == ["b c.py", "plain", "", "é"]
