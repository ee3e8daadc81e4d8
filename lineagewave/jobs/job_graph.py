"""Jobs over a scheduler's integer job graph (the ``job_edges`` table).

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame. The graph of every job is the simple digraph of the
table: distinct rows with a non-null ``dst`` and ``src`` different from
``dst``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagewave.operators import approx, graph, reach
from lineagewave.session import store_observed
from lineagewave.sources.tables import load
from lineagewave.sources import sinks


def job_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The simple job graph, stored once so every later round reuses it."""
    return store_observed(graph.simple_edges(load(spark, tables_dir, "job_edges")), "job-graph", rows=F.count(F.lit(1)))[0]


def transitive_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of jobs where the first reaches the second."""
    return reach.transitive_closure(job_graph(spark, tables_dir))


def transitive_reduction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job dependencies that no longer chain implies; fails on a cycle.

    The reduced edge table is written to ``out_dir`` (a fresh folder beneath
    the shared work folder by default) and returned read back.
    """
    from lineagewave.session import new_output_dir

    kept = reach.transitive_reduction(job_graph(spark, tables_dir))
    target = out_dir or new_output_dir(spark, "job-reduction")
    kept.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def redundant_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job dependencies implied by a longer chain; fails on a cycle."""
    return reach.redundant_edges(job_graph(spark, tables_dir))


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- and out-degree of every job in the reduced graph."""
    e = job_graph(spark, tables_dir)
    kept = reach.transitive_reduction(e)
    return graph.node_degrees(graph.graph_vertices(e), kept)


def execution_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest wave (longest path from a root) of every job."""
    return reach.execution_levels(job_graph(spark, tables_dir))


def level_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of jobs per wave."""
    levels = execution_levels(spark, tables_dir)
    return levels.groupBy("level").agg(F.count(F.lit(1)).alias("jobs"))


def descendant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of jobs downstream and upstream of every job."""
    return reach.descendant_counts(job_graph(spark, tables_dir))


def approx_descendant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimate of downstream jobs, without the full closure."""
    return approx.approx_descendant_counts(job_graph(spark, tables_dir))


def hub_descendants(spark: SparkSession, tables_dir: str, hub: int = 1) -> DataFrame:
    """Every job downstream of ``hub`` with its shortest distance."""
    e = job_graph(spark, tables_dir)
    roots = spark.createDataFrame([(int(hub),)], "id bigint")
    return reach.reachable_from(e, roots).where(F.col("id") != F.lit(hub))


def weak_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent groups of jobs, labelled by their smallest id."""
    return reach.weak_components(job_graph(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of fan-out and fan-in."""
    e = job_graph(spark, tables_dir)
    return graph.degree_distribution(graph.graph_vertices(e), e)


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99, 0.999 and 1.0 of the in-degree."""
    e = job_graph(spark, tables_dir)
    return graph.in_degree_quantiles(graph.graph_vertices(e), e, [0.5, 0.9, 0.99, 0.999, 1.0])


def export_graph_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the job graph as vertex and edge Parquet tables; return both read back."""
    from lineagewave.session import new_output_dir

    e = job_graph(spark, tables_dir)
    target = out_dir or new_output_dir(spark, "job-graph")
    v, e2 = sinks.write_graph_parquet(graph.graph_vertices(e), e, target)
    return graph.graph_table(v, e2)


# Reference SQL (DuckDB, tables registered as views under their names) used
# to test the jobs above; each states its result without any iteration
# strategy of its own.
_SIMPLE_JOB_EDGES = "e AS (SELECT DISTINCT src, dst FROM job_edges WHERE dst IS NOT NULL AND src <> dst)"
_JOB_CLOSURE_CTE = "c(src, dst) AS (SELECT src, dst FROM e UNION SELECT c.src, e.dst FROM c JOIN e ON c.dst = e.src)"

JOB_GRAPH_CLOSURE = f"WITH RECURSIVE {_SIMPLE_JOB_EDGES}, {_JOB_CLOSURE_CTE} SELECT src, dst FROM c"

JOB_GRAPH_REDUNDANT_EDGES = f"""
WITH RECURSIVE {_SIMPLE_JOB_EDGES}, {_JOB_CLOSURE_CTE},
longer AS (SELECT DISTINCT e.src, c.dst FROM e JOIN c ON e.dst = c.src)
SELECT e.src, e.dst FROM e SEMI JOIN longer ON e.src = longer.src AND e.dst = longer.dst
"""

JOB_GRAPH_REDUCTION = f"""
WITH RECURSIVE {_SIMPLE_JOB_EDGES}, {_JOB_CLOSURE_CTE},
longer AS (SELECT DISTINCT e.src, c.dst FROM e JOIN c ON e.dst = c.src)
SELECT e.src, e.dst FROM e ANTI JOIN longer ON e.src = longer.src AND e.dst = longer.dst
"""

_JOB_LEVELS_CTE = """v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
lv(id, level) AS (
  SELECT id, 0 FROM v WHERE id NOT IN (SELECT dst FROM e)
  UNION SELECT e.dst, lv.level + 1 FROM lv JOIN e ON e.src = lv.id
),
levels AS (SELECT id, CAST(max(level) AS INTEGER) AS level FROM lv GROUP BY id)"""

JOB_GRAPH_LEVELS = f"WITH RECURSIVE {_SIMPLE_JOB_EDGES}, {_JOB_LEVELS_CTE} SELECT id, level FROM levels"

JOB_GRAPH_LEVEL_WIDTHS = (
    f"WITH RECURSIVE {_SIMPLE_JOB_EDGES}, {_JOB_LEVELS_CTE} "
    "SELECT level, CAST(count(*) AS BIGINT) AS jobs FROM levels GROUP BY level"
)

JOB_GRAPH_DESCENDANT_COUNTS = f"""
WITH RECURSIVE {_SIMPLE_JOB_EDGES}, {_JOB_CLOSURE_CTE},
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
d AS (SELECT src AS id, count(*) AS n FROM c WHERE src <> dst GROUP BY src),
a AS (SELECT dst AS id, count(*) AS n FROM c WHERE src <> dst GROUP BY dst)
SELECT v.id, CAST(coalesce(d.n, 0) AS BIGINT) AS descendants, CAST(coalesce(a.n, 0) AS BIGINT) AS ancestors
FROM v LEFT JOIN d ON v.id = d.id LEFT JOIN a ON v.id = a.id
"""

JOB_GRAPH_REDUCED_DEGREES = f"""
WITH RECURSIVE {_SIMPLE_JOB_EDGES}, {_JOB_CLOSURE_CTE},
longer AS (SELECT DISTINCT e.src, c.dst FROM e JOIN c ON e.dst = c.src),
r AS (SELECT e.src, e.dst FROM e ANTI JOIN longer ON e.src = longer.src AND e.dst = longer.dst),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
i AS (SELECT dst AS id, count(*) AS n FROM r GROUP BY dst),
o AS (SELECT src AS id, count(*) AS n FROM r GROUP BY src)
SELECT v.id, CAST(coalesce(i.n, 0) AS BIGINT) AS in_degree, CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree,
       CAST(coalesce(i.n, 0) + coalesce(o.n, 0) AS BIGINT) AS degree
FROM v LEFT JOIN i ON v.id = i.id LEFT JOIN o ON v.id = o.id
"""

JOB_GRAPH_DEGREE_DISTRIBUTION = f"""
WITH {_SIMPLE_JOB_EDGES},
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
i AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY dst),
o AS (SELECT src AS id, count(*) AS n FROM e GROUP BY src),
deg AS (SELECT v.id, coalesce(i.n, 0) AS ind, coalesce(o.n, 0) AS outd FROM v LEFT JOIN i ON v.id = i.id LEFT JOIN o ON v.id = o.id)
SELECT 'out' AS direction, CAST(outd AS BIGINT) AS degree, CAST(count(*) AS BIGINT) AS vertices FROM deg GROUP BY outd
UNION ALL
SELECT 'in', CAST(ind AS BIGINT), CAST(count(*) AS BIGINT) FROM deg GROUP BY ind
"""

JOB_GRAPH_HUB_DISTANCES = f"""
WITH RECURSIVE {_SIMPLE_JOB_EDGES},
b(id, d) AS (SELECT dst, 1 FROM e WHERE src = 1 UNION SELECT e.dst, b.d + 1 FROM b JOIN e ON e.src = b.id)
SELECT id, CAST(min(d) AS INTEGER) AS distance FROM b WHERE id <> 1 GROUP BY id
"""

JOB_GRAPH_EXPORT = f"""
WITH {_SIMPLE_JOB_EDGES}
SELECT 'vertex' AS kind, id AS src, CAST(NULL AS BIGINT) AS dst FROM (SELECT src AS id FROM e UNION SELECT dst FROM e)
UNION ALL
SELECT 'edge', src, dst FROM e
"""
