"""Composed plans over a notebook corpus: from source text to a reduced, scheduled graph.

These compose the extraction, variable and lineage operators with the graph
jobs. The notebook graph has string ids (catalog names and file paths);
edges point from upstream to consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagewave.operators import graph, lineage, reach
from lineagewave.session import cut
from lineagewave.sources import sinks


def notebook_graph_edges(notebooks: DataFrame, catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` of the dependency rows: no null target, no self-edge."""
    deps = lineage.dependency_edges(notebooks, catalog, rules)
    return graph.simple_edges(deps)


def write_notebook_dependencies(
    notebooks: DataFrame, catalog: DataFrame, rules: DataFrame, out_dir: str
) -> DataFrame:
    """Write the raw dependency rows and the graph's vertex and edge tables.

    Under ``out_dir``: ``dependencies`` (the bag of ``(src, dst, path)``
    rows, null targets included), ``vertices`` and ``edges``. Returns the
    edge table read back.
    """
    spark = notebooks.sparkSession
    base = out_dir.rstrip("/")
    deps = lineage.dependency_edges(notebooks, catalog, rules, with_path=True)
    deps.write.mode("errorifexists").parquet(f"{base}/dependencies")
    raw = spark.read.parquet(f"{base}/dependencies")
    edges = graph.simple_edges(graph.drop_self_edges(raw))
    _, e = sinks.write_graph_parquet(graph.graph_vertices(edges), edges, base)
    return e


def reduce_and_write(edges: DataFrame, out_dir: str) -> DataFrame:
    """Reduce a notebook graph and write both graphs as tables and GEXF.

    Raises :class:`~lineagewave.operators.reach.CyclicGraphError` before
    writing anything if the graph is cyclic. Under ``out_dir``:
    ``original/{vertices,edges}``, ``reduced/{vertices,edges}``,
    ``original.gexf`` and ``reduced.gexf``. Returns the reduced edges read
    back.
    """
    e = cut(edges.select("src", "dst"))
    kept = cut(reach.transitive_reduction(e))
    vertices = cut(graph.graph_vertices(e))
    base = out_dir.rstrip("/")
    sinks.write_graph_parquet(vertices, e, f"{base}/original")
    _, reduced = sinks.write_graph_parquet(vertices, kept, f"{base}/reduced")
    sinks.write_gexf(vertices, e, f"{base}/original.gexf")
    sinks.write_gexf(vertices, kept, f"{base}/reduced.gexf")
    return reduced


def schedule_slack(edges: DataFrame) -> DataFrame:
    """Earliest level, latest level and slack of every vertex; raises if cyclic."""
    e = cut(edges.select("src", "dst"))
    levels = cut(reach.execution_levels(e))
    heights = reach.vertex_heights(e)
    top = levels.agg(F.max("level").alias("H"))
    return (
        levels.join(heights, "id")
        .crossJoin(F.broadcast(top))
        .select(
            "id",
            "level",
            (F.col("H") - F.col("height")).cast("int").alias("latest_level"),
        )
        .withColumn("slack", (F.col("latest_level") - F.col("level")).cast("int"))
    )


def component_depths(edges: DataFrame) -> DataFrame:
    """Per weak component: smallest id, vertex and edge counts, and waves."""
    e = cut(edges.select("src", "dst"))
    comps = cut(reach.weak_components(e))
    levels = reach.execution_levels(e)
    per_vertex = comps.join(levels, "id")
    v = per_vertex.groupBy("component").agg(
        F.count(F.lit(1)).alias("vertices"), (F.max("level") + 1).cast("int").alias("waves")
    )
    ec = (
        e.join(comps.select(F.col("id").alias("src"), "component"), "src")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    return v.join(ec, "component", "left").select(
        "component", "vertices", F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"), "waves"
    )


def dependency_savings(edges: DataFrame) -> DataFrame:
    """Per vertex with an incoming edge: its upstreams, how many the reduction keeps, and the rest."""
    e = cut(edges.select("src", "dst"))
    kept = reach.transitive_reduction(e)
    up = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("upstreams"))
    kp = kept.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("kept"))
    return (
        up.join(kp, "id", "left")
        .select("id", "upstreams", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"))
        .withColumn("dropped", F.col("upstreams") - F.col("kept"))
    )


def schedule_waves(levels: DataFrame) -> DataFrame:
    """Per level, the sorted ids on it and their number.

    One output row per level holds that level's whole id list, as the
    report asks; the list is built by a partial aggregation, so each task
    only sorts what it merges.
    """
    return levels.groupBy("level").agg(
        F.count(F.lit(1)).alias("n_tables"), F.array_sort(F.collect_list("id")).alias("tables")
    )


def top_read(edges: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` upstreams read by the most distinct targets, ranked 1..n.

    ``orderBy().limit()`` runs as a per-partition top-k followed by one
    merge of at most ``n`` rows per partition.
    """
    readers = edges.groupBy(F.col("src").alias("upstream")).agg(F.countDistinct("dst").alias("readers"))
    top = readers.orderBy(F.col("readers").desc(), F.col("upstream").asc()).limit(n)
    from pyspark.sql import Window

    # At most n rows reach this window.
    w = Window.orderBy(F.col("readers").desc(), F.col("upstream").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "upstream", F.col("readers").cast("bigint"))


def layered_layout(edges: DataFrame) -> DataFrame:
    """Two-dimensional drawing positions for every vertex of a DAG.

    A layered layout: ``x`` spreads the execution levels over [-1, 1] and
    ``y`` spreads the vertices of one level over [-1, 1] in id order. The
    position within a level comes from a dense numbering of the sorted
    vertices minus the first number of the level, so no level is gathered
    in one task.
    """
    e = cut(edges.select("src", "dst"))
    levels = cut(reach.execution_levels(e))
    idx = graph.ranked(levels.select("id", "level"), ["level", "id"], "n")
    per_level = idx.groupBy("level").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("width"))
    top = levels.agg(F.max("level").alias("H"))
    pos = idx.join(per_level, "level").crossJoin(F.broadcast(top))
    x = F.when(F.col("H") > 0, F.col("level") / F.col("H") * 2 - 1).otherwise(F.lit(0.0))
    y = F.when(F.col("width") > 1, (F.col("n") - F.col("first")) / (F.col("width") - 1) * 2 - 1).otherwise(F.lit(0.0))
    return pos.select("id", x.cast("double").alias("x"), y.cast("double").alias("y"), "level")


#: Distances between levels and between neighbours on a level of a drawing, in pixels.
LEVEL_GAP, NEIGHBOUR_GAP = 240.0, 40.0


def drawing(edges: DataFrame) -> DataFrame:
    """The shapes of a picture of the reduced graph: a circle for each vertex, a line for each edge kept.

    Returns ``(kind, src, dst, degree, x1, y1, x2, y2, radius)``. Levels run from
    left to right, the vertices of one level from top to bottom. The radius
    grows with the degree but stays below half the distance of neighbours, so
    circles never overlap. Raises if the graph is cyclic.
    """
    e = cut(edges.select("src", "dst"))
    order = reach.ancestry(e)
    kept = cut(reach.transitive_reduction(e, order))
    places = graph.ranked(order.select("id", "level"), ["level", "id"], "n")
    first = places.groupBy("level").agg(F.min("n").alias("first"))
    circles = cut(
        places.join(first, "level")
        .join(graph.node_degrees(order.select("id"), kept), "id")
        .select(
            "id",
            "degree",
            ((F.col("level") + 1) * LEVEL_GAP).alias("x"),
            ((F.col("n") - F.col("first") + 1) * NEIGHBOUR_GAP).alias("y"),
            (3 + 16 * F.col("degree") / (F.col("degree") + 8)).alias("radius"),
        )
    )
    nothing = F.lit(None)
    nodes = circles.select(
        F.lit("node").alias("kind"), F.col("id").alias("src"), nothing.cast("string").alias("dst"), "degree",
        F.col("x").alias("x1"), F.col("y").alias("y1"), nothing.cast("double").alias("x2"), nothing.cast("double").alias("y2"), "radius",
    )
    lines = graph.edge_triplets(kept, circles, ["x", "y"]).select(
        F.lit("edge").alias("kind"), "src", "dst", nothing.cast("bigint").alias("degree"),
        F.col("src_x").alias("x1"), F.col("src_y").alias("y1"), F.col("dst_x").alias("x2"), F.col("dst_y").alias("y2"),
        nothing.cast("double").alias("radius"),
    )
    return cut(nodes.unionByName(lines))
