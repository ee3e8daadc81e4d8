"""Schedules from the notebook graph: finish times, workflows and rebuild plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagewave.operators import lineage, reach
from lineagewave.operators.extract import target_tables
from lineagewave.operators.runs import last_good_runs
from lineagewave.plans.notebook_graph import notebook_graph_edges
from lineagewave.session import cut, new_output_dir
from lineagewave.sources import exports as ex

WORKFLOW_SCHEMA = "path string, target string, depends_on array<string>"


def finish_times(edges: DataFrame, run_seconds: DataFrame) -> DataFrame:
    """Earliest start and finish of every vertex: ``(id, run_seconds, start_seconds, finish_seconds)``.

    A vertex starts when all its direct upstreams are finished; one without a
    run time takes none. The edges are laid out by the level of their source, so
    that each level reads only its own; what passes between levels is one row
    for each vertex that has been reached and can't start yet. Raises if the
    graph is cyclic.
    """
    spark = edges.sparkSession
    e = cut(edges.select("src", "dst"))
    levels = cut(reach.execution_levels(e).join(run_seconds, "id", "left"))
    links = new_output_dir(spark, "links-by-level")
    ends = levels.select(F.col("id").alias("dst"), F.struct("id", "level", "run_seconds").alias("vertex"))
    starts = levels.select(F.col("id").alias("src"), F.col("level").alias("src_level"))
    e.join(ends, "dst").join(starts, "src").select("src", "vertex", "src_level").repartition("src_level", "src").write.partitionBy(
        "src_level"
    ).parquet(links)
    top = levels.agg(F.max("level")).first()[0]

    def finished(rows: DataFrame) -> DataFrame:
        return rows.withColumn("finish_seconds", F.col("start_seconds") + F.coalesce("run_seconds", F.lit(0.0)))

    layer = finished(levels.where("level = 0").select("id", "run_seconds", F.lit(0.0).alias("start_seconds")))
    done, waiting = layer, None
    for level in range(1, (top or 0) + 1):
        reached = (
            spark.read.schema("src string, vertex struct<id:string,level:int,run_seconds:double>, src_level int")
            .parquet(links)
            .where(F.col("src_level") == level - 1)
            .join(layer.select(F.col("id").alias("src"), F.col("finish_seconds").alias("start_seconds")), "src")
            .select("vertex.*", "start_seconds")
        )
        if waiting is not None:
            reached = reached.unionByName(waiting)
        reached = cut(reached.groupBy("id", "level", "run_seconds").agg(F.max("start_seconds").alias("start_seconds")))
        layer = finished(reached.where(F.col("level") == level).drop("level"))
        waiting = reached.where(F.col("level") > level)
        done = done.unionByName(layer)
    return done


def write_workflow(notebooks: DataFrame, catalog: DataFrame, builders: DataFrame, out_dir: str) -> DataFrame:
    """Write one task for each notebook as a line of JSON, and return the tasks as read back.

    ``builders`` is ``(path, target)``. A notebook waits for those that build
    what it reads, except for other builders of its own target; ``depends_on``
    lists the waits that no chain of others implies, sorted. Raises before
    writing if notebooks wait for each other in a cycle.
    """
    built = builders.where("target is not null").distinct()
    reads = lineage.upstream_objects(notebooks, catalog).select("path", F.col("upstream").alias("target")).distinct()
    waits = (
        reads.join(built.withColumnRenamed("path", "src"), "target")
        .join(built.select(F.col("path"), F.col("target").alias("own")), "path", "left")
        .where(~F.col("target").eqNullSafe(F.col("own")))
        .select("src", F.col("path").alias("dst"))
        .distinct()
    )
    kept = reach.transitive_reduction(cut(waits))
    lists = kept.groupBy(F.col("dst").alias("path")).agg(F.array_sort(F.collect_list("src")).alias("depends_on"))
    tasks = builders.join(lists, "path", "left").select(
        "path", "target", F.coalesce("depends_on", F.array().cast("array<string>")).alias("depends_on")
    )
    tasks.write.mode("errorifexists").json(out_dir)
    return notebooks.sparkSession.read.schema(WORKFLOW_SCHEMA).json(out_dir)


def _changed_since(notebooks: DataFrame, exports: DataFrame, runs_of: DataFrame) -> DataFrame:
    """Paths whose source now differs from their source at a time: ``(path, id)``.

    ``runs_of`` is ``(path, id, started_at)``. Texts are compared by SHA-256, so
    that whole sources are never shuffled.
    """
    source, ok = ex.decoded(F.col("content"))
    versions = exports.where(ok).select("path", "exported_at", F.sha2(source, 256).alias("digest"))
    first = notebooks.select("path", F.sha2("source", 256).alias("first_digest"))
    before = F.col("exported_at") <= F.col("started_at")
    seen = (
        runs_of.join(versions, "path")
        .groupBy("path", "id")
        .agg(F.max_by("digest", "exported_at").alias("now"), F.max_by("digest", F.when(before, F.col("exported_at"))).alias("then"))
    )
    # Without an export the text is what it always was.
    return seen.join(first, "path", "left").where(~F.col("now").eqNullSafe(F.coalesce("then", "first_digest"))).select("path", "id")


def rebuild_plan(notebooks: DataFrame, exports: DataFrame, runs: DataFrame, catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Tables to rebuild now, why, and in which wave: ``(id, reason, wave)``.

    The latest good export of a notebook replaces its source. A table is
    rebuilt if it never ran (``never_run``), if the source of a notebook that
    builds it has changed since its last good run (``code``), or if a direct
    upstream finished after that run began or is rebuilt itself (``upstream``).
    The first of these is the reason. Tables of one wave can be built together.
    Raises if the graph is cyclic.
    """
    latest = ex.latest_exports(exports, decodable_only=True)
    kept = notebooks.select("path", "source").join(latest, "path", "left_anti")
    corpus = cut(kept.unionByName(latest.select("path", ex.decoded(F.col("content"))[0].alias("source"))))
    edges = cut(notebook_graph_edges(corpus, catalog, rules))
    reach.execution_levels(edges)
    builders = cut(target_tables(corpus, rules).where("target is not null").distinct())
    last = cut(last_good_runs(runs, builders))
    tables = builders.select(F.col("target").alias("id")).distinct()

    never = tables.join(last, "id", "left_anti").select("id", F.lit(1).alias("rank"))
    runs_of = builders.withColumnRenamed("target", "id").join(last, "id").select("path", "id", "started_at")
    code = _changed_since(notebooks, exports, runs_of).select("id", F.lit(2).alias("rank"))
    upstream = (
        edges.join(last.select(F.col("id").alias("src"), F.col("finished_at").alias("built")), "src")
        .join(last.select(F.col("id").alias("dst"), "started_at"), "dst")
        .where("built > started_at")
        .select(F.col("dst").alias("id"), F.lit(3).alias("rank"))
    )
    causes = cut(never.unionByName(code).unionByName(upstream))
    after = reach.reachable_from(edges, causes.select("id").distinct()).select("id", F.lit(3).alias("rank"))
    reasons = cut(causes.unionByName(after).groupBy("id").agg(F.min("rank").alias("rank")))
    inside = edges.join(reasons.select(F.col("id").alias("src")), "src", "left_semi").join(
        reasons.select(F.col("id").alias("dst")), "dst", "left_semi"
    )
    waves = reach.execution_levels(inside, vertices=reasons.select("id"))
    reason = F.element_at(F.array(F.lit("never_run"), F.lit("code"), F.lit("upstream")), F.col("rank"))
    return reasons.join(waves, "id").select("id", reason.alias("reason"), F.col("level").alias("wave"))
