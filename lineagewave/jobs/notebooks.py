"""Jobs over a notebook corpus (``notebooks``, ``target_rules``, ``catalog_listing``).

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame. Jobs that must leave tables behind write them to a
fresh folder beneath the session's shared work folder unless given
``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagewave.functions import patterns as P
from lineagewave.operators import approx, extract, graph, lineage, reach, variables
from lineagewave.plans import notebook_graph as plan
from lineagewave.session import cut, new_output_dir
from lineagewave.sources import sinks
from lineagewave.sources.tables import load


def _nb(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "notebooks")


def _cat(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "catalog_listing")


def _rules(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "target_rules")


def _scan(spark: SparkSession, d: str, seeds: bool = False) -> DataFrame:
    return variables.scan_notebooks(_nb(spark, d), seeds=seeds)


def _edges(spark: SparkSession, d: str) -> DataFrame:
    return cut(plan.notebook_graph_edges(_nb(spark, d), _cat(spark, d), _rules(spark, d)))


# Extraction -----------------------------------------------------------------


def notebook_names(spark: SparkSession, d: str) -> DataFrame:
    """Each notebook's name: the last segment of its path."""
    return extract.notebook_names(_nb(spark, d))


def target_tables(spark: SparkSession, d: str) -> DataFrame:
    """The table each notebook builds, from the ordered naming rules."""
    return extract.target_tables(_nb(spark, d), _rules(spark, d))


def widget_params(spark: SparkSession, d: str) -> DataFrame:
    """Name and default of every text widget."""
    return extract.widget_params(_nb(spark, d))


def conf_params(spark: SparkSession, d: str) -> DataFrame:
    """Every variable-marked session setting."""
    return extract.conf_params(_nb(spark, d))


def declared_params(spark: SparkSession, d: str) -> DataFrame:
    """Widgets then settings, in precedence order."""
    return extract.declared_params(_nb(spark, d))


def assignments(spark: SparkSession, d: str) -> DataFrame:
    """The first value assigned to each name in each notebook."""
    return extract.assignments(_nb(spark, d))


def split_blocks(spark: SparkSession, d: str) -> DataFrame:
    """Blocks of each source in which references are searched."""
    return extract.split_blocks(_nb(spark, d))


def extract_refs(spark: SparkSession, d: str) -> DataFrame:
    """Candidate table names after FROM, JOIN and in spark.table calls."""
    return extract.extract_refs(_nb(spark, d))


def extract_refs_trimmed(spark: SparkSession, d: str) -> DataFrame:
    """Candidate names with trailing punctuation cut."""
    return extract.extract_refs(_nb(spark, d), trim=True)


def distinct_refs(spark: SparkSession, d: str) -> DataFrame:
    """Candidate names once per block and clause."""
    return extract.distinct_refs(_nb(spark, d))


# Variables ------------------------------------------------------------------


def collect_variables(spark: SparkSession, d: str) -> DataFrame:
    """Each notebook's parameters plus the assignments they need."""
    return variables.collect_variables(_scan(spark, d))


def collect_variables_seeded(spark: SparkSession, d: str) -> DataFrame:
    """As collect_variables, also following placeholders of reference tokens."""
    return variables.collect_variables(_scan(spark, d, seeds=True))


def variable_refs(spark: SparkSession, d: str) -> DataFrame:
    """The placeholders each collected variable's value refers to."""
    return variables.variable_refs(_scan(spark, d))


def resolve_variables(spark: SparkSession, d: str) -> DataFrame:
    """Fully expanded variable values with their status."""
    return variables.resolve_variables(_scan(spark, d))


def variable_cycles(spark: SparkSession, d: str) -> DataFrame:
    """Variables on or depending on a placeholder cycle."""
    return variables.variable_cycles(_scan(spark, d))


def substitute_refs(spark: SparkSession, d: str) -> DataFrame:
    """Reference tokens with variables filled in."""
    return variables.substitute_refs(_scan(spark, d))


# Lineage --------------------------------------------------------------------


def catalog_tables(spark: SparkSession, d: str) -> DataFrame:
    """Every catalog table by its dotted three-part name."""
    return lineage.catalog_tables(_cat(spark, d))


def validate_tables(spark: SparkSession, d: str) -> DataFrame:
    """Resolved references that are real catalog tables (exact match)."""
    return lineage.validate_tables(variables.substitute_refs(_scan(spark, d)), _cat(spark, d))


def validate_tables_nocase(spark: SparkSession, d: str) -> DataFrame:
    """Resolved references matched to catalog tables ignoring case."""
    return lineage.validate_tables(variables.substitute_refs(_scan(spark, d)), _cat(spark, d), case_sensitive=False)


def path_sources(spark: SparkSession, d: str) -> DataFrame:
    """Resolved references that read files directly."""
    return lineage.path_sources(variables.substitute_refs(_scan(spark, d)))


def upstream_objects(spark: SparkSession, d: str) -> DataFrame:
    """Everything each notebook reads: catalog tables and file paths."""
    return lineage.upstream_objects(_nb(spark, d), _cat(spark, d))


def dependency_edges(spark: SparkSession, d: str) -> DataFrame:
    """Upstream objects paired with the target of the notebook reading them (a bag)."""
    return lineage.dependency_edges(_nb(spark, d), _cat(spark, d), _rules(spark, d))


def drop_self_edges(spark: SparkSession, d: str) -> DataFrame:
    """Dependency rows without those in which a table feeds itself."""
    return graph.drop_self_edges(dependency_edges(spark, d))


def build_graph(spark: SparkSession, d: str) -> DataFrame:
    """The simple notebook graph as one ``(kind, src, dst)`` table."""
    v, e = graph.build_graph(drop_self_edges(spark, d))
    return graph.graph_table(v, e)


def graph_counts(spark: SparkSession, d: str) -> DataFrame:
    """Number of vertices and edges of the notebook graph."""
    v, e = graph.build_graph(drop_self_edges(spark, d))
    return graph.graph_counts(v, e)


def notebook_dependencies(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """The notebook graph's edges, after writing raw rows, vertices and edges."""
    target = out_dir or new_output_dir(spark, "notebook-dependencies")
    return plan.write_notebook_dependencies(_nb(spark, d), _cat(spark, d), _rules(spark, d), target)


# Graph results ----------------------------------------------------------------


def reduce_notebook_dependencies(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """The transitive reduction of the notebook graph; both graphs are written."""
    target = out_dir or new_output_dir(spark, "notebook-reduction")
    return plan.reduce_and_write(_edges(spark, d), target)


def reduced_graph_gexf(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """The reduced notebook graph written as GEXF and parsed back."""
    e = _edges(spark, d)
    kept = reach.transitive_reduction(e)
    target = out_dir or new_output_dir(spark, "reduced-gexf")
    sinks.write_gexf(graph.graph_vertices(e), kept, target)
    return sinks.read_gexf(spark, target)


def notebook_schedule(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Execution level of every table of the notebook graph; written as a table."""
    levels = reach.execution_levels(_edges(spark, d))
    target = out_dir or new_output_dir(spark, "notebook-schedule")
    levels.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def schedule_waves(spark: SparkSession, d: str) -> DataFrame:
    """Per level, the sorted tables that can be built together."""
    return plan.schedule_waves(reach.execution_levels(_edges(spark, d)))


def schedule_slack(spark: SparkSession, d: str) -> DataFrame:
    """Earliest and latest level of every table, and the slack between them."""
    return plan.schedule_slack(_edges(spark, d))


def critical_path(spark: SparkSession, d: str) -> DataFrame:
    """Tables on a longest dependency chain (no slack), with their level.

    These bound the duration of a full rebuild: delaying any of them delays
    the last wave.
    """
    return schedule_slack(spark, d).where(F.col("slack") == 0).select("id", "level")


def ancestor_distances(spark: SparkSession, d: str) -> DataFrame:
    """Every ancestor of every table with the shortest number of steps to it."""
    c = reach.transitive_closure(_edges(spark, d), with_distance=True)
    return c.select(F.col("dst").alias("id"), F.col("src").alias("ancestor"), F.col("distance").cast("int"))


def dependency_savings(spark: SparkSession, d: str) -> DataFrame:
    """Per target: declared upstreams, those the reduction keeps, and the rest."""
    return plan.dependency_savings(_edges(spark, d))


def component_depths(spark: SparkSession, d: str) -> DataFrame:
    """Per independent group of the notebook graph: size and waves to build it."""
    return plan.component_depths(_edges(spark, d))


def layout_positions(spark: SparkSession, d: str) -> DataFrame:
    """Layered drawing positions for every vertex of the reduced notebook graph."""
    e = _edges(spark, d)
    return plan.layered_layout(reach.transitive_reduction(e))


def draw_reduced_graph(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """The reduced notebook graph drawn as an SVG picture; returns its circles and lines."""
    shapes = plan.drawing(_edges(spark, d))
    sinks.write_svg(shapes, out_dir or new_output_dir(spark, "reduced-svg"))
    return shapes


# Reports --------------------------------------------------------------------


def top_read_tables(spark: SparkSession, d: str) -> DataFrame:
    """The twenty upstream objects read by the most notebook targets."""
    return plan.top_read(_edges(spark, d), 20)


def _schema_of(col):
    return F.concat_ws(".", F.get(F.split(col, r"\."), 0), F.get(F.split(col, r"\."), 1))


def schema_dependency_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Catalog-table dependencies rolled up to (source schema, target schema)."""
    e = _edges(spark, d)
    names = lineage.catalog_tables(_cat(spark, d)).withColumnRenamed("full_name", "src")
    cat_edges = e.join(names, "src", "left_semi")
    cat = _cat(spark, d).select(
        F.concat_ws(".", "table_catalog", "table_schema", "table_name").alias("src"),
        F.concat_ws(".", "table_catalog", "table_schema").alias("src_schema"),
    )
    return (
        cat_edges.join(cat, "src")
        .groupBy("src_schema", _schema_of(F.col("dst")).alias("dst_schema"))
        .agg(F.count(F.lit(1)).alias("edges"))
    )


def cross_environment_reads(spark: SparkSession, d: str) -> DataFrame:
    """Edges whose source table lives in another catalog than the target."""
    e = _edges(spark, d)
    names = lineage.catalog_tables(_cat(spark, d)).withColumnRenamed("full_name", "src")
    return (
        e.join(names, "src", "left_semi")
        .select(
            "src",
            "dst",
            F.substring_index("src", ".", 1).alias("src_catalog"),
            F.substring_index("dst", ".", 1).alias("dst_catalog"),
        )
        .where(F.col("src_catalog") != F.col("dst_catalog"))
    )


def approx_distinct_upstreams_by_schema(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct upstream objects read by each target schema."""
    e = _edges(spark, d).select("src", _schema_of(F.col("dst")).alias("dst_schema"))
    return approx.approx_distinct_by(e, "dst_schema", "src")


def notebook_reads_by_catalog(spark: SparkSession, d: str) -> DataFrame:
    """Per notebook and catalog, how many distinct catalog tables it reads there.

    Moving a notebook between environments means every table it reads from
    another catalog must exist there too; this shows where each notebook's
    reads point.
    """
    return lineage.reads_by_catalog(lineage.upstream_objects(_nb(spark, d), _cat(spark, d)))


def hardcoded_catalog_refs(spark: SparkSession, d: str) -> DataFrame:
    """Table references that spell the catalog out instead of using a parameter."""
    srefs = variables.substitute_refs(_scan(spark, d))
    names = lineage.catalog_tables(_cat(spark, d)).withColumnRenamed("full_name", "resolved")
    valid = srefs.join(names, "resolved", "left_semi")
    return (
        valid.where(~F.col("token").contains("{"))
        .groupBy("path", F.col("resolved").alias("upstream"))
        .agg(F.count(F.lit(1)).alias("refs"))
    )


def broken_references(spark: SparkSession, d: str) -> DataFrame:
    """Three-part names that match no catalog table, flagged when only case differs."""
    srefs = variables.substitute_refs(_scan(spark, d))
    looks = srefs.where(F.col("resolved").rlike(P.THREE_PART_NAME)).select("path", "resolved").distinct()
    names = lineage.catalog_tables(_cat(spark, d))
    exact = names.withColumnRenamed("full_name", "resolved")
    lowered = names.select(F.lower("full_name").alias("lk")).distinct()
    missing = looks.join(exact, "resolved", "left_anti")
    return (
        missing.withColumn("lk", F.lower("resolved"))
        .join(lowered.withColumn("lower_match", F.lit(True)), "lk", "left")
        .select("path", "resolved", F.coalesce("lower_match", F.lit(False)).alias("lower_match"))
    )


def column_reads(spark: SparkSession, d: str) -> DataFrame:
    """Which columns of which tables each notebook reads, to see who is hit when a column changes."""
    return lineage.column_reads(_nb(spark, d), _cat(spark, d))


def environment_dry_run(spark: SparkSession, d: str, parameter: str = "env", value: str = "prd") -> DataFrame:
    """The tables each notebook would read in production, and which of these do not exist."""
    reads = lineage.reads_with_values(_nb(spark, d), _cat(spark, d), {parameter: value})
    return reads.withColumnRenamed("given", f"{value}_upstream")


def written_tables(spark: SparkSession, d: str) -> DataFrame:
    """Tables each notebook writes, and whether each is the one its path says it builds."""
    nb = _nb(spark, d).withColumn("target", extract.target_expression(_rules(spark, d), F.col("path")))
    expected = F.coalesce(F.col("written") == F.col("target"), F.lit(False))
    return variables.written_tables(nb, ["path", "target"]).select("path", "written", "target", expected.alias("as_expected"))


def unmapped_notebooks(spark: SparkSession, d: str) -> DataFrame:
    """Notebooks whose path matches no naming rule, with the rows they lose."""
    nb = _nb(spark, d)
    unm = extract.target_tables(nb, _rules(spark, d)).where(F.col("target").isNull()).select("path")
    deps = lineage.dependency_edges(nb, _cat(spark, d), _rules(spark, d), with_path=True)
    lost = deps.where(F.col("dst").isNull()).groupBy("path").agg(F.count(F.lit(1)).alias("upstreams"))
    return unm.join(lost, "path", "left").select("path", F.coalesce("upstreams", F.lit(0)).cast("bigint").alias("upstreams"))


def unused_catalog_tables(spark: SparkSession, d: str) -> DataFrame:
    """Catalog tables that no notebook reads and no notebook builds."""
    nb = _nb(spark, d)
    cat = _cat(spark, d)
    names = lineage.catalog_tables(cat)
    read = lineage.validate_tables(variables.substitute_refs(variables.scan_notebooks(nb)), cat).select(
        F.col("upstream").alias("full_name")
    )
    built = extract.target_tables(nb, _rules(spark, d)).where(F.col("target").isNotNull()).select(
        F.col("target").alias("full_name")
    )
    return names.join(read, "full_name", "left_anti").join(built, "full_name", "left_anti")


def _count(arr):
    """Number of elements of an array column; 0 for a null array."""
    n = F.size(arr)
    return F.coalesce(F.when(n >= 0, n), F.lit(0)).cast("bigint")


def notebook_summary(spark: SparkSession, d: str) -> DataFrame:
    """One line per notebook: target, parameter, block, reference and upstream counts."""
    nb = _nb(spark, d)
    cat = _cat(spark, d)
    withtarget = nb.withColumn("target", extract.target_expression(_rules(spark, d), F.col("path")))
    sc = variables.scan_notebooks(withtarget.withColumn("n_blocks", F.size(F.split(F.col("source"), P.BLOCK_SEPARATOR, -1))))
    sc = cut(sc)
    base = sc.select(
        "path",
        "target",
        _count(F.col("params")).alias("n_params"),
        F.coalesce(F.when(F.col("n_blocks") >= 0, F.col("n_blocks")), F.lit(0)).cast("bigint").alias("n_blocks"),
        _count(F.col("drefs")).alias("n_refs"),
        _count(F.filter("rvars", lambda v: v["status"] != F.lit("ok"))).alias("n_bad_variables"),
    )
    ups = lineage.upstream_objects_from_refs(variables.substitute_refs(sc), cat)
    n_up = ups.groupBy("path").agg(F.count(F.lit(1)).alias("n_upstreams"))
    return base.join(n_up, "path", "left").select(
        "path",
        "target",
        "n_params",
        "n_blocks",
        "n_refs",
        F.coalesce("n_upstreams", F.lit(0)).cast("bigint").alias("n_upstreams"),
        F.greatest(F.col("n_bad_variables"), F.lit(0)).cast("bigint").alias("n_bad_variables"),
    )


def widget_default_profile(spark: SparkSession, d: str) -> DataFrame:
    """Which widget names carry which defaults, in how many notebooks."""
    w = extract.widget_params(_nb(spark, d))
    return w.groupBy("name", "raw_value").agg(F.countDistinct("path").alias("notebooks"))


def duplicate_sources(spark: SparkSession, d: str) -> DataFrame:
    """Notebooks whose source text equals another notebook's.

    Texts are compared by their SHA-256, so no source leaves its task. Group
    statistics are joined back to their members instead of gathering member
    lists, and are cut first: Spark can then split the join where one group
    holds a large share of all notebooks.
    """
    nb = _nb(spark, d).where(F.length("source") > 0)
    keyed = nb.select("path", F.sha2("source", 256).alias("digest"))
    groups = keyed.groupBy("digest").agg(F.min("path").alias("group_path"), F.count(F.lit(1)).alias("copies"))
    return keyed.join(cut(groups.where("copies > 1")), "digest").select("path", "group_path", "copies")


def path_source_inventory(spark: SparkSession, d: str) -> DataFrame:
    """File paths read directly, with how many notebooks and reads each has."""
    ps = lineage.path_sources(variables.substitute_refs(_scan(spark, d)))
    return ps.groupBy("upstream").agg(F.countDistinct("path").alias("notebooks"), F.count(F.lit(1)).alias("reads"))


def readers_of_table(spark: SparkSession, d: str, table: str) -> DataFrame:
    """Notebooks that read ``table``, with the targets they build."""
    nb = _nb(spark, d)
    ups = lineage.upstream_objects(nb, _cat(spark, d))
    hit = ups.where((F.col("kind") == "table") & (F.col("upstream") == F.lit(table))).select("path").distinct()
    return hit.join(extract.target_tables(nb, _rules(spark, d)), "path")


def listed_notebooks_dependencies(spark: SparkSession, d: str, paths: DataFrame) -> DataFrame:
    """Raw dependency rows of the listed notebooks only (``paths`` has a ``path`` column)."""
    nb = _nb(spark, d).join(paths.select("path").distinct(), "path", "left_semi")
    return lineage.dependency_edges(nb, _cat(spark, d), _rules(spark, d))


# Reference SQL (DuckDB, tables registered as views under their names) used
# to test the jobs above.
CATALOG_FULL_NAMES = (
    "SELECT table_catalog || '.' || table_schema || '.' || table_name AS full_name FROM catalog_listing"
)

NOTEBOOK_NAMES = "SELECT path, string_split(path, '/')[-1] AS name FROM notebooks"

NOTEBOOK_TARGETS = """
SELECT n.path,
       (SELECT r.prefix || string_split(n.path, '/')[-1]
        FROM target_rules r WHERE contains(n.path, r.needle)
        ORDER BY r.priority LIMIT 1) AS target
FROM notebooks n
"""
