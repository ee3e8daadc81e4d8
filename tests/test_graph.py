"""Graph jobs against brute-force models on small graphs built by the tests."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lineagewave.operators import graph, reach
from lineagewave.plans.notebook_graph import layered_layout


def edges_df(spark, pairs, kind="bigint"):
    return spark.createDataFrame(pairs, f"src {kind}, dst {kind}")


def closure_model(pairs):
    reach_ = {(a, b) for a, b in pairs}
    changed = True
    while changed:
        changed = False
        for (a, b), (c, d) in itertools.product(list(reach_), list(reach_)):
            if b == c and (a, d) not in reach_:
                reach_.add((a, d))
                changed = True
    return reach_


def reduction_model(pairs):
    c = closure_model(pairs)
    return {(u, v) for u, v in pairs if not any((u, w) in pairs and (w, v) in c for w in {x for _, x in pairs})}


def levels_model(pairs):
    vs = {x for p in pairs for x in p}
    lv = {v: 0 for v in vs}
    for _ in range(len(vs)):
        for u, v in pairs:
            lv[v] = max(lv[v], lv[u] + 1)
    return lv


dags = st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=25).map(
    lambda ps: sorted({(min(a, b), max(a, b)) for a, b in ps if a != b})
).filter(bool)


@settings(max_examples=6, deadline=None)
@given(dags)
def test_reduction_closure_levels_match_models(spark, pairs):
    e = graph.simple_edges(edges_df(spark, pairs))
    kept = {(r["src"], r["dst"]) for r in reach.transitive_reduction(e).collect()}
    assert kept == reduction_model(set(pairs))
    assert closure_model(kept) == closure_model(set(pairs))
    red = {(r["src"], r["dst"]) for r in reach.redundant_edges(e).collect()}
    assert red | kept == set(pairs) and not (red & kept)
    lv = {r["id"]: r["level"] for r in reach.execution_levels(e).collect()}
    assert lv == levels_model(pairs)
    clo = {(r["src"], r["dst"]) for r in reach.transitive_closure(e).collect()}
    assert clo == closure_model(set(pairs))


def test_long_shortcut_and_diamond(spark):
    e = edges_df(spark, [(1, 2), (2, 3), (3, 4), (1, 4), (5, 6), (5, 7), (6, 8), (7, 8)])
    kept = {(r["src"], r["dst"]) for r in reach.transitive_reduction(e).collect()}
    assert (1, 4) not in kept and len(kept) == 7


def test_cycles_raise_and_are_listed(spark):
    e = edges_df(spark, [("a", "b"), ("b", "a"), ("b", "c")], "string")
    with pytest.raises(reach.CyclicGraphError) as err:
        reach.transitive_reduction(e)
    assert set(err.value.sample) <= {"a", "b"}
    assert {r["id"] for r in reach.cycle_nodes(e).collect()} == {"a", "b"}
    comps = {r["id"]: (r["component"], r["size"]) for r in reach.strong_components(e).collect()}
    assert comps == {"a": ("a", 2), "b": ("a", 2)}


def test_simple_edges_drop_nulls_self_edges_and_repeats(spark):
    e = edges_df(spark, [("a", "b"), ("a", "b"), ("a", "a"), ("a", None), ("b ", "a")], "string")
    assert sorted(tuple(r) for r in graph.simple_edges(e).collect()) == [("a", "b"), ("b ", "a")]


def test_weak_components_and_dense_index(spark):
    e = edges_df(spark, [(3, 4), (4, 5), (10, 11)])
    comps = {r["id"]: r["component"] for r in reach.weak_components(e).collect()}
    assert comps == {3: 3, 4: 3, 5: 3, 10: 10, 11: 10}
    ids = graph.dense_index(graph.graph_vertices(e), "id", "vid").collect()
    assert sorted(r["vid"] for r in ids) == list(range(5))


def test_closure_and_reduction_of_a_small_graph(spark):
    pairs = [(1, 2), (2, 3), (3, 4), (1, 3), (1, 4), (2, 5), (5, 4), (4, 6), (1, 6), (6, 7), (3, 7)]
    e = graph.simple_edges(edges_df(spark, pairs))
    clo = {(r["src"], r["dst"]) for r in reach.transitive_closure(e).collect()}
    assert clo == closure_model(set(pairs))
    kept = {(r["src"], r["dst"]) for r in reach.transitive_reduction(e).collect()}
    assert kept == reduction_model(set(pairs))


def test_three_layer_story(spark):
    # Three bronze tables feed two collated tables and one silver table, and
    # both collated tables feed silver: the bronze-to-silver edges are implied.
    bronze, collated = ["b1", "b2", "b3"], ["c1", "c2"]
    pairs = [(b, c) for b in bronze for c in collated] + [(b, "silver") for b in bronze] + [(c, "silver") for c in collated]
    e = graph.simple_edges(edges_df(spark, pairs, "string"))
    kept = {(r["src"], r["dst"]) for r in reach.transitive_reduction(e).collect()}
    assert kept == set(pairs) - {(b, "silver") for b in bronze}
    levels = {r["id"]: r["level"] for r in reach.execution_levels(e).collect()}
    assert levels == {"b1": 0, "b2": 0, "b3": 0, "c1": 1, "c2": 1, "silver": 2}


def test_graph_derived_from_part_keys(spark, tables_root):
    import os

    from pyspark.sql import functions as F

    part = spark.read.parquet(os.path.join(tables_root, "sf0.001", "part.parquet")).select("p_partkey")
    divisors = F.array(*[F.lit(d) for d in (2, 3, 6, 8)])
    raw = part.select("p_partkey", F.explode(divisors).alias("d")).select(
        F.floor(F.col("p_partkey") / F.col("d")).cast("bigint").alias("src"), F.col("p_partkey").cast("bigint").alias("dst")
    )
    e = graph.simple_edges(raw)
    assert e.count() == 781
    assert reach.transitive_closure(e).count() == 2507
    assert reach.transitive_reduction(e).count() == 392
    assert reach.execution_levels(e).agg(F.max("level")).first()[0] == 8


@settings(max_examples=4, deadline=None)
@given(dags)
def test_reduction_is_idempotent_and_partitioning_free(spark, pairs):
    e = graph.simple_edges(edges_df(spark, pairs))
    once = reach.transitive_reduction(e)
    twice = {(r["src"], r["dst"]) for r in reach.transitive_reduction(once).collect()}
    kept = {(r["src"], r["dst"]) for r in once.collect()}
    assert twice == kept
    spread = {(r["src"], r["dst"]) for r in reach.transitive_reduction(e.repartition(7)).collect()}
    assert spread == kept


def test_dependency_plan_has_no_cartesian_product(spark):
    from lineagewave.operators import lineage

    # Two made-up notebooks and a one-table catalog.
    nb = spark.createDataFrame([("/ws/a", "FROM c.s.t"), ("/ws/b", "JOIN c.s.t")], "path string, source string")
    cat = spark.createDataFrame([("c", "s", "t")], "table_catalog string, table_schema string, table_name string")
    rules = spark.createDataFrame([(1, "/ws/", "c.s.")], "priority int, needle string, prefix string")
    plan = lineage.dependency_edges(nb, cat, rules)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_slack_marks_the_longest_chain(spark):
    from lineagewave.plans import notebook_graph

    e = edges_df(spark, [("a", "b"), ("b", "c"), ("a", "c"), ("d", "c")], "string")
    got = {r["id"]: (r["level"], r["latest_level"], r["slack"]) for r in notebook_graph.schedule_slack(e).collect()}
    assert got == {"a": (0, 0, 0), "b": (1, 1, 0), "c": (2, 2, 0), "d": (0, 1, 1)}


def test_reads_by_catalog(spark):
    from lineagewave.operators import lineage

    ups = spark.createDataFrame(
        [("/n1", "dev.s.t", "table"), ("/n1", "dev.s.u", "table"), ("/n1", "dev.s.t", "table"), ("/n1", "prd.s.t", "table"),
         ("/n1", "parquet.`/x`", "path")],
        "path string, upstream string, kind string",
    )
    got = {(r["catalog"], r["tables"]) for r in lineage.reads_by_catalog(ups).collect()}
    assert got == {("dev", 2), ("prd", 1)}


def test_approx_descendants_on_a_cyclic_graph(spark):
    from lineagewave.operators import approx

    pairs = [(1, 2), (2, 3), (3, 2), (3, 4), (5, 1), (6, 7)]
    e = graph.simple_edges(edges_df(spark, pairs))
    got = {r["id"]: r["estimate"] for r in approx.approx_descendant_counts(e).collect()}
    exact = {r["id"]: r["descendants"] for r in reach.descendant_counts(e).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[v] - exact[v]) < 0.5 for v in exact)


def test_ranked_numbers_rows_in_order_over_several_partitions(spark):
    rows = spark.range(1000).select((F.col("id") * 37 % 1000).alias("v")).repartition(7)
    got = graph.ranked(rows, ["v"], "n").collect()
    assert len(got) == 1000 and all(r["v"] == r["n"] for r in got)


def test_layout_spreads_each_level_evenly_in_id_order(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = layered_layout(edges_df(spark, [(1, x) for x in range(10, 61)])).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    leaves = sorted((r["id"], r["y"]) for r in rows if r["id"] != 1)
    assert [y for _, y in leaves] == pytest.approx([i / 25 - 1 for i in range(51)])


def test_components_of_long_and_linked_cycles(spark):
    ring = [(i, (i + 1) % 60) for i in range(60)]
    # Two cycles with a vertex between them, and a tail behind the second.
    linked = [(100, 101), (101, 100), (101, 102), (102, 103), (103, 104), (104, 105), (105, 103), (105, 106)]
    got = {tuple(r) for r in reach.strong_components(edges_df(spark, ring + linked)).collect()}
    want = {(i, 0, 60) for i in range(60)} | {(100, 100, 2), (101, 100, 2)} | {(i, 103, 3) for i in (103, 104, 105)}
    assert got == want


def test_edges_of_a_hub_are_shared_by_several_tasks(spark):
    rows = [(1, i) for i in range(10, 6010)] + [(i, i + 7000) for i in range(10, 3010)]
    out = reach.lay_out(spark.createDataFrame(rows, "src bigint, dst bigint"), partitions=9)
    sizes = [r["count"] for r in out.table.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 9000 and max(sizes) < 4000
    hub = out.with_fan(spark.createDataFrame([(1,), (10,)], "id bigint"))
    assert {r.id: r.fan for r in hub.collect()} == {1: 6, 10: 1}
    assert out.follow(hub).count() == 6001


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repaired_reduction_equals_a_new_one(spark, seed):
    r = random.Random(seed)
    pairs = {tuple(sorted(r.sample(range(14), 2))) for _ in range(40)}
    gone, new = set(r.sample(sorted(pairs), seed - 1)), {tuple(sorted(r.sample(range(16), 2))) for _ in range(3)}
    after = (pairs - gone) | new
    kept = edges_df(spark, sorted(reduction_model(pairs)))
    got = reach.repair_reduction(edges_df(spark, sorted(pairs)), edges_df(spark, sorted(after)), kept)
    assert sorted(map(tuple, got.collect())) == sorted(reduction_model(after))


def test_repair_refuses_a_cycle_and_keeps_an_unchanged_graph(spark):
    before, kept = edges_df(spark, [(1, 2), (2, 3), (1, 3)]), edges_df(spark, [(1, 2), (2, 3)])
    assert sorted(map(tuple, reach.repair_reduction(before, before, kept).collect())) == [(1, 2), (2, 3)]
    with pytest.raises(reach.CyclicGraphError):
        reach.repair_reduction(before, edges_df(spark, [(1, 2), (2, 3), (3, 1)]), kept)


def test_components_use_more_partitions_for_more_links(spark, monkeypatch):
    used = []
    store = reach.store_observed
    monkeypatch.setattr(reach, "store_observed", lambda *a, **k: used.append(spark.conf.get("spark.sql.shuffle.partitions")) or store(*a, **k))
    monkeypatch.setattr("lineagewave.session.SHUFFLED_ROWS", 4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    pairs = [(i, i + 2) for i in range(30)]
    got = {r.id: r.component for r in reach.weak_components(edges_df(spark, pairs)).collect()}
    assert got == {i: i % 2 for i in range(32)}
    assert set(used) == {"15"} and spark.conf.get("spark.sql.shuffle.partitions") == before
