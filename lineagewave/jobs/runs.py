"""Jobs that plan notebook runs: schedules with durations, workflows, rebuilds, early reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineagewave.operators import extract, runs
from lineagewave.plans import schedules
from lineagewave.plans.notebook_graph import notebook_graph_edges
from lineagewave.session import cut, new_output_dir
from lineagewave.sources.tables import load


def _graph(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    """The notebook graph's edges, and the table each notebook builds."""
    notebooks, rules = load(spark, d, "notebooks"), load(spark, d, "target_rules")
    return cut(notebook_graph_edges(notebooks, load(spark, d, "catalog_listing"), rules)), extract.target_tables(notebooks, rules)


def schedule_with_durations(spark: SparkSession, d: str) -> DataFrame:
    """Earliest start and finish of every table in a full rebuild, by the notebooks' usual run times."""
    edges, builders = _graph(spark, d)
    return schedules.finish_times(edges, runs.run_times(load(spark, d, "notebook_runs"), builders))


def early_reads(spark: SparkSession, d: str) -> DataFrame:
    """Dependencies that past runs did not honour: readers that started during a build of their input."""
    edges, builders = _graph(spark, d)
    return runs.early_reads(edges, load(spark, d, "notebook_runs"), builders)


def notebook_workflow(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """The workflow to schedule: a task for each notebook with the notebooks it must wait for."""
    notebooks = load(spark, d, "notebooks")
    builders = extract.target_tables(notebooks, load(spark, d, "target_rules"))
    target = out_dir or new_output_dir(spark, "notebook-workflow")
    return schedules.write_workflow(notebooks, load(spark, d, "catalog_listing"), builders, target)


def rebuild_plan(spark: SparkSession, d: str) -> DataFrame:
    """Tables whose code or upstreams changed since their last good run, and all that depends on them."""
    tables = [load(spark, d, name) for name in ("notebooks", "exports", "notebook_runs", "catalog_listing", "target_rules")]
    return schedules.rebuild_plan(*tables)


def table_freshness(spark: SparkSession, d: str) -> DataFrame:
    """How old the data in each table really is, followed back through the builds it came from."""
    edges, builders = _graph(spark, d)
    return runs.table_freshness(edges, load(spark, d, "notebook_runs"), builders)
