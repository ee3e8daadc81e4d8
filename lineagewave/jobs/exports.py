"""Jobs over the export log of notebook sources (``exports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagewave.operators import extract, lineage
from lineagewave.plans import history, refresh, workflow
from lineagewave.session import cut, new_output_dir
from lineagewave.sources import exports as ex, sinks
from lineagewave.sources.tables import load


def decode_sources(spark: SparkSession, d: str) -> DataFrame:
    """Every export row decoded, flagging payloads that do not decode."""
    return ex.decode_sources(load(spark, d, "exports"))


def ingest_exports(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Current source per path from the export log.

    Checks the input schema, writes the current sources keyed by path to
    ``current`` and the undecodable rows (path, exported_at) to
    ``quarantine`` under the output folder, and returns ``current``.
    """
    target = (out_dir or new_output_dir(spark, "ingest-exports")).rstrip("/")
    raw = spark.read.parquet(f"{d.rstrip('/')}/exports.parquet")
    current = ex.ingest_exports(raw)
    current.write.mode("errorifexists").parquet(f"{target}/current")
    ex.undecodable(load(spark, d, "exports")).write.mode("errorifexists").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/current")


def dependency_changes(spark: SparkSession, d: str) -> DataFrame:
    """Upstreams added or removed between each path's first and latest decodable export."""
    exports = load(spark, d, "exports")
    catalog = load(spark, d, "catalog_listing")
    ok = ex.decode_sources(exports).where("decode_ok")
    ends = (
        ok.groupBy("path")
        .agg(
            F.min_by("source", "exported_at").alias("first"),
            F.max_by("source", "exported_at").alias("latest"),
            F.min("exported_at").alias("t0"),
            F.max("exported_at").alias("t1"),
        )
        .where(F.col("t0") < F.col("t1"))
    )
    versions = ends.select(
        "path",
        F.explode(
            F.array(
                F.struct(F.lit("first").alias("version"), F.col("first").alias("source")),
                F.struct(F.lit("latest").alias("version"), F.col("latest").alias("source")),
            )
        ).alias("v"),
    ).select("path", "v.version", "v.source")
    ups = lineage.upstream_objects(versions, catalog, keys=["path", "version"]).select("path", "version", "upstream").distinct()
    sides = ups.groupBy("path", "upstream").agg(
        F.max((F.col("version") == "first").cast("int")).alias("in_first"),
        F.max((F.col("version") == "latest").cast("int")).alias("in_latest"),
    )
    return sides.where(F.col("in_first") != F.col("in_latest")).select(
        "path", "upstream", F.when(F.col("in_latest") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


def refresh_dependencies(spark: SparkSession, d: str, state_dir: str | None = None) -> DataFrame:
    """Dependency rows kept current as notebooks are re-exported.

    A state folder without a committed version starts from the notebooks
    table; any other goes on from its last one. Then the exports that are newer
    than the state are applied (see :mod:`lineagewave.plans.refresh`).
    """
    state = state_dir or new_output_dir(spark, "refresh-dependencies")
    catalog = load(spark, d, "catalog_listing")
    rules = load(spark, d, "target_rules")
    if refresh.current_version(spark, state) is None:
        refresh.initialise(load(spark, d, "notebooks"), catalog, rules, state)
    return refresh.apply_exports(load(spark, d, "exports"), catalog, rules, state)


def dependency_history(spark: SparkSession, d: str, state_dir: str | None = None) -> DataFrame:
    """What each notebook read from when to when, kept across runs in the state folder.

    Each row also names the table that the notebook builds.
    """
    state = state_dir or new_output_dir(spark, "dependency-history")
    versions = history.apply_exports(load(spark, d, "exports"), load(spark, d, "catalog_listing"), state)
    target = extract.target_expression(load(spark, d, "target_rules"), F.col("path"))
    return history.periods(versions).withColumn("dst", target)


def workflow_changes(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Dependencies to add to and remove from the scheduled workflow, month by month.

    Writes the latest month's reduced graph as tables of vertices and edges
    under the output folder.
    """
    log, catalog, rules = (load(spark, d, name) for name in ("exports", "catalog_listing", "target_rules"))
    last = cut(workflow.last_month(log))
    edges = cut(workflow.monthly_dependencies(log, catalog, rules))
    kept = cut(workflow.reduce_by_month(edges))
    sinks.write_graph_parquet(*workflow.latest_graph(edges, kept, last), out_dir or new_output_dir(spark, "workflow-changes"))
    return workflow.edge_changes(kept, last)
