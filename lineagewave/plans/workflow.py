"""How the smallest workflow that orders the notebooks changes from month to month.

The graphs of all months are reduced together, as one graph in which every
vertex carries its month. So the number of rounds is that of the deepest
month, however many months there are. A notebook's source is scanned once for
each month that brings a new version of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineagewave.operators import extract, graph, lineage, reach
from lineagewave.sources import exports as ex

#: Length of the month and the space before each vertex's own id.
PREFIX = len("2026-01-01 ")


def _decodable(exports: DataFrame) -> DataFrame:
    """The exports that decode, with their month in UTC."""
    month = F.trunc(F.to_date(F.to_utc_timestamp("exported_at", F.current_timezone())), "month")
    return exports.where(ex.decoded(F.col("content"))[1]).withColumn("month", month)


def last_month(exports: DataFrame) -> DataFrame:
    """One row with the month of the last decodable export as ``last``."""
    return _decodable(exports).agg(F.max("month").alias("last"))


def monthly_dependencies(exports: DataFrame, catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """The simple dependency graph at the end of every month: ``(month, src, dst)``.

    A month's corpus holds the latest decodable export of each path until then.
    Months (in UTC) run from the first such export to the last one. Repeated
    and late rows change nothing.
    """
    good = _decodable(exports)
    # Versions are chosen by time alone; payloads follow for the chosen ones only.
    latest = good.groupBy("path", "month").agg(F.max("exported_at").alias("exported_at"))
    last = latest.agg(F.add_months(F.max("month"), 1).alias("end"))
    following = F.lead("month").over(Window.partitionBy("path").orderBy("month"))
    held = latest.withColumn("until", following).crossJoin(F.broadcast(last))  # one row
    months = F.sequence("month", F.add_months(F.coalesce("until", "end"), -1), F.expr("interval 1 month"))
    held = held.select("path", "exported_at", F.explode(months).alias("month"))

    version = ["path", "exported_at"]
    source, _ = ex.decoded(F.col("content"))
    chosen = good.join(latest.select(version), version, "left_semi").dropDuplicates(version).select(*version, source.alias("source"))
    reads = lineage.upstream_objects(chosen, catalog, keys=version).select(*version, F.col("upstream").alias("src")).distinct()
    target = extract.target_expression(rules, F.col("path"))
    edges = held.join(reads, version).select("month", "src", target.alias("dst"))
    return edges.where("dst is not null and src <> dst").distinct()


def reduce_by_month(edges: DataFrame) -> DataFrame:
    """The transitive reduction of every month's graph: ``(month, src, dst)``.

    Raises :class:`~lineagewave.operators.reach.CyclicGraphError`, naming some
    vertices on a cycle, if a month's graph has one.
    """
    placed = [F.concat_ws(" ", F.col("month").cast("string"), end).alias(end) for end in ("src", "dst")]
    try:
        kept = reach.transitive_reduction(edges.select(placed))
    except reach.CyclicGraphError as e:
        raise reach.CyclicGraphError([vertex[PREFIX:] for vertex in e.sample]) from e
    own = [F.substr(end, F.lit(PREFIX + 1)).alias(end) for end in ("src", "dst")]
    return kept.select(F.to_date(F.left("src", F.lit(PREFIX - 1))).alias("month"), *own)


def edge_changes(graphs: DataFrame, last: DataFrame) -> DataFrame:
    """Edges that a month's graph has and the one before has not, or the other way round.

    Returns ``(month, src, dst, change)`` with ``added`` or ``removed``, up to
    the month in the one row of ``last``. Before the first month there is no edge.
    """
    by_month = Window.partitionBy("src", "dst").orderBy("month")
    near = graphs.withColumns({"before": F.lag("month").over(by_month), "after": F.lead("month").over(by_month)})
    following = F.add_months("month", 1)
    added = F.when(F.col("before").isNull() | (F.add_months("before", 1) < F.col("month")), F.struct("month", F.lit("added").alias("change")))
    removed = F.when(F.col("after").isNull() | (F.col("after") > following), F.struct(following.alias("month"), F.lit("removed").alias("change")))
    changes = near.select("src", "dst", F.explode(F.array(added, removed)).alias("c")).where("c is not null")
    changes = changes.select("c.month", "src", "dst", "c.change").crossJoin(F.broadcast(last))  # one row
    return changes.where("month <= last").drop("last")


def latest_graph(edges: DataFrame, kept: DataFrame, last: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices and reduced edges of the month in the one row of ``last``."""
    month = F.broadcast(last.withColumnRenamed("last", "month"))
    return graph.graph_vertices(edges.join(month, "month")), kept.join(month, "month").select("src", "dst")
