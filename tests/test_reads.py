"""Columns that queries read, and reads under other parameter values, on small sources made up for the test."""

from lineagewave.operators import lineage

CATALOG = [("c", "s", "t"), ("c", "s", "u"), ("dev", "s", "t"), ("prd", "s", "t"), ("dev", "s", "new")]


def tables(spark, sources):
    notebooks = spark.createDataFrame(list(sources.items()), "path string, source string")
    return notebooks, spark.createDataFrame(CATALOG, "table_catalog string, table_schema string, table_name string")


def test_columns_are_read_through_aliases(spark):
    sources = {
        "plain": "SELECT a.X, A.y, b.*, z FROM c.s.t AS a JOIN c.s.u b ON a.k = b.k",
        "chained": "select t.one, u.two from c.s.t\n join c.s.u u where t.one = u.three",  # the first table has no alias
        "other query": "SELECT a.x FROM c.s.t a; SELECT a.y, b.z",
        "not columns": "SELECT a.count(1), x.a.y, a.b.c FROM c.s.t a",
        "two tables": "SELECT k.x FROM c.s.t k UNION SELECT k.y FROM c.s.u K",
        "filled": 'dbutils.widgets.text("cat", "c")\nq = f"""SELECT r.id FROM {cat}.s.t r"""\nr.late',
        "unknown": "SELECT a.x FROM c.s.gone a JOIN C.s.t b ON b.k",
        "word": "SELECT asset.x, set.y FROM c.s.t asset",
        "empty": "",
        "null": None,
    }
    got = sorted(tuple(r) for r in lineage.column_reads(*tables(spark, sources)).collect())
    t, u = "c.s.t", "c.s.u"
    assert got == sorted(
        [("plain", t, "x"), ("plain", t, "y"), ("plain", t, "k"), ("plain", u, "*"), ("plain", u, "k")]
        + [("chained", u, "two"), ("chained", u, "three"), ("other query", t, "x"), ("not columns", t, "b")]
        + [("two tables", x, c) for x in (t, u) for c in "xy"]
        + [("filled", t, "id"), ("word", t, "x")]
    )


def test_reads_with_another_environment(spark):
    env = 'dbutils.widgets.text("env", "dev")\n'
    sources = {
        "moves": env + "SELECT * FROM {env}.s.t JOIN {env}.s.t",
        "misses": env + "SELECT * FROM {env}.s.new JOIN c.s.u",
        "chain": env + 'spark.conf.set("var.cat", f\'{env}\')\nSELECT * FROM ${var.cat}.s.t',
        "none": 'env = "dev"\nSELECT * FROM c.s.t JOIN gone.s.t',
        "null": None,
    }
    notebooks, catalog = tables(spark, sources)
    got = sorted(tuple(r) for r in lineage.reads_with_values(notebooks, catalog, {"env": "prd"}).collect())
    assert got == [
        ("chain", "dev.s.t", "prd.s.t", "found"),
        ("misses", "c.s.u", "c.s.u", "same"),
        ("misses", "dev.s.new", "prd.s.new", "missing"),
        ("moves", "dev.s.t", "prd.s.t", "found"),
        ("none", "c.s.t", "c.s.t", "same"),
    ]
