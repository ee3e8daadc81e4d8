"""Graph construction and per-vertex measures over edge tables.

Every function takes an edge DataFrame with columns ``src`` and ``dst`` of
the same type (string or bigint ids) and returns a DataFrame. Nothing is
collected: counts, degrees and joins run as ordinary aggregations, and the
partial (map-side) aggregation Spark inserts keeps hub vertices such as a
shared root job from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def simple_edges(edges: DataFrame) -> DataFrame:
    """The simple directed graph of an edge bag.

    Drops rows with a null endpoint and self-edges, and removes repeated rows.
    Ids are compared exactly (case and white space matter).
    """
    return (
        edges.select("src", "dst")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def drop_self_edges(deps: DataFrame) -> DataFrame:
    """Drop rows where a table feeds itself; null targets and repeats stay."""
    return deps.where(~F.col("src").eqNullSafe(F.col("dst")))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct endpoints of ``edges`` as ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def build_graph(deps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn dependency rows into ``(vertices, edges)`` of a simple digraph.

    Edges are the distinct rows with a non-null ``dst`` (self-edges are
    expected to be removed beforehand by :func:`drop_self_edges`); vertices are
    their endpoints, so a table linked only to itself or only through a null
    target does not appear.
    """
    edges = deps.select("src", "dst").where(F.col("dst").isNotNull() & F.col("src").isNotNull()).distinct()
    return graph_vertices(edges), edges


def graph_table(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Stack vertices and edges into one ``(kind, src, dst)`` table."""
    v = vertices.select(
        F.lit("vertex").alias("kind"), F.col("id").alias("src"), F.lit(None).cast(vertices.schema["id"].dataType).alias("dst")
    )
    e = edges.select(F.lit("edge").alias("kind"), "src", "dst")
    return v.unionByName(e)


def graph_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row with the number of vertices and edges (0 and 0 when empty)."""
    nv = vertices.agg(F.count(F.lit(1)).alias("n_vertices"))
    ne = edges.agg(F.count(F.lit(1)).alias("n_edges"))
    # Both sides are single-row global aggregates, so this product has one row.
    return nv.crossJoin(ne)


def _endpoint_counts(edges: DataFrame) -> DataFrame:
    """Per id: number of edges leaving it and number entering it."""
    return (
        edges.select(
            F.explode(
                F.array(
                    F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                    F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
                )
            ).alias("e")
        )
        .groupBy(F.col("e.id").alias("id"))
        .agg(F.sum("e.o").cast("bigint").alias("out_degree"), F.sum("e.i").cast("bigint").alias("in_degree"))
    )


def node_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """In-, out- and total degree of every vertex; zeros for isolated ones."""
    counts = _endpoint_counts(edges)
    return (
        vertices.join(counts, "id", "left")
        .select(
            "id",
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        )
        .withColumn("degree", F.col("in_degree") + F.col("out_degree"))
    )


def connection_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Out-degree of every vertex with a display label ``<id> # of connections: <n>``."""
    out = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("connections"))
    return (
        vertices.join(out, "id", "left")
        .select("id", F.coalesce("connections", F.lit(0)).cast("bigint").alias("connections"))
        .withColumn(
            "label",
            F.concat(F.col("id").cast("string"), F.lit(" # of connections: "), F.col("connections").cast("string")),
        )
    )


def edge_triplets(edges: DataFrame, attrs: DataFrame, attr_cols: list[str] | None = None) -> DataFrame:
    """Attach vertex attributes to both ends of every edge.

    ``attrs`` has an ``id`` column and the attribute columns; each attribute
    ``a`` appears as ``src_a`` and ``dst_a``. Edges whose ends have no
    attribute row are kept with nulls.
    """
    cols = attr_cols or [c for c in attrs.columns if c != "id"]
    s = attrs.select(F.col("id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in cols])
    d = attrs.select(F.col("id").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in cols])
    return edges.join(s, "src", "left").join(d, "dst", "left").select(
        "src", "dst", *[f"src_{c}" for c in cols], *[f"dst_{c}" for c in cols]
    )


def degree_distribution(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Histogram of out- and in-degrees: ``(direction, degree, vertices)``."""
    deg = node_degrees(vertices, edges)
    both = deg.select(
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
                F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
            )
        ).alias("d")
    )
    return both.groupBy("d.direction", "d.degree").agg(F.count(F.lit(1)).alias("vertices"))


def in_degree_quantiles(vertices: DataFrame, edges: DataFrame, qs: list[float], accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles of the in-degree over all vertices.

    Uses ``percentile_approx`` (a mergeable Greenwald-Khanna style summary,
    relative rank error ``1 / accuracy``); the quantile 1.0 is the exact
    maximum.
    """
    deg = node_degrees(vertices, edges)
    inner = [q for q in qs if q < 1.0]
    aggs = [F.percentile_approx("in_degree", inner, accuracy).alias("p"), F.max("in_degree").alias("mx")]
    row = deg.agg(*aggs)
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in inner]).alias("q"), F.col("p").alias("v"))
    out = row.select(F.explode(pairs).alias("z")).select(F.col("z.q").alias("q"), F.col("z.v").alias("in_degree"))
    if any(q >= 1.0 for q in qs):
        out = out.unionByName(row.select(F.lit(1.0).alias("q"), F.col("mx").alias("in_degree")))
    return out.select(F.col("q").cast("double"), F.col("in_degree").cast("bigint"))


def dense_index(ids: DataFrame, id_col: str = "id", out_col: str = "vid") -> DataFrame:
    """Number the distinct values of ``id_col`` densely from 0 to n-1, in no set order.

    Each partition numbers its own rows; a one-row-per-partition table of
    partition sizes turns into offsets, so no step sorts or gathers the ids
    in one task. The input is checkpointed first so that the partitioning the
    numbers depend on cannot change if a task is recomputed.
    """
    return _numbered(ids.select(id_col).distinct(), out_col)


def ranked(rows: DataFrame, order: list, out_col: str) -> DataFrame:
    """Number the rows from 0 to n-1 in the given order, without gathering them in one task.

    Rows are range-partitioned and sorted, and every partition numbers its
    own. Rows that are equal in ``order`` are numbered in no set order.
    """
    return _numbered(rows.repartitionByRange(*order).sortWithinPartitions(*order), out_col)


def _numbered(rows: DataFrame, out_col: str) -> DataFrame:
    """Number rows in the order of their partitions and of their places in these."""
    from lineagewave.session import cut

    tagged = cut(rows.withColumns({"_p": F.spark_partition_id(), "_m": F.monotonically_increasing_id()}))
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    # One row per partition: the running total over partitions is small.
    offsets = sizes.select(
        "_p",
        "_m0",
        (F.sum("_n").over(_partition_order()) - F.col("_n")).alias("_off"),
    )
    return tagged.join(F.broadcast(offsets), "_p").select(
        *rows.columns, (F.col("_m") - F.col("_m0") + F.col("_off")).cast("bigint").alias(out_col)
    )


def _partition_order():
    from pyspark.sql import Window

    return Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
