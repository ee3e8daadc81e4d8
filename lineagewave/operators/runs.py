"""What the log of notebook runs says about tables: run times, last good runs, overlaps.

Runs are tied to tables through ``builders``, a table ``(path, target)`` of the
notebooks and the table each builds. Repeated log rows count once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineagewave.operators.graph import ranked
from lineagewave.operators.reach import spread_least
from lineagewave.session import cut, map_arrow

#: Runs are matched by the days on which they were under way.
DAY_MICROS = 86_400_000_000


def run_times(runs: DataFrame, builders: DataFrame) -> DataFrame:
    """``(id, run_seconds)``: mean length of the good runs of each table's slowest notebook."""
    length = F.unix_micros("finished_at") - F.unix_micros("started_at")
    good = runs.where("status = 'succeeded' and finished_at >= started_at").distinct()
    per_notebook = good.groupBy("path").agg((F.avg(length) / 1e6).alias("seconds"))
    return (
        builders.where("target is not null")
        .join(per_notebook, "path")
        .groupBy(F.col("target").alias("id"))
        .agg(F.max("seconds").alias("run_seconds"))
    )


def last_good_runs(runs: DataFrame, builders: DataFrame) -> DataFrame:
    """``(id, started_at, finished_at)`` of the good run of each table that started last."""
    good = runs.where("status = 'succeeded' and finished_at is not null")
    last = F.max(F.struct("started_at", "run_id", "finished_at")).alias("run")
    return (
        good.join(builders.where("target is not null").distinct(), "path")
        .groupBy(F.col("target").alias("id"))
        .agg(last)
        .select("id", "run.started_at", "run.finished_at")
    )


def early_reads(edges: DataFrame, runs: DataFrame, builders: DataFrame) -> DataFrame:
    """Dependencies whose reader started while the table it reads was being built.

    Returns ``(src, dst, dst_runs, early_runs)``: all runs of the reader, and
    those among them that started during a run of ``src``. Both sides meet on
    the table and the day, so each start is compared with the few runs of one
    table on one day; a table that very many others read only makes the side of
    the starts large, which Spark can split.
    """
    of_tables = (
        runs.where("finished_at > started_at")
        .distinct()
        .join(builders.where("target is not null").distinct(), "path")
        .select("run_id", "target", F.unix_micros("started_at").alias("began"), F.unix_micros("finished_at").alias("ended"))
    )

    def day(micros):
        return F.floor(micros / DAY_MICROS)

    under_way = of_tables.select(
        F.col("target").alias("src"), "began", "ended", F.explode(F.sequence(day(F.col("began")), day(F.col("ended")))).alias("day")
    )
    starts = of_tables.select(F.col("target").alias("dst"), F.col("began").alias("start"), day(F.col("began")).alias("day"))
    during = (F.col("r.src") == F.col("w.src")) & (F.col("r.day") == F.col("w.day"))
    during &= (F.col("w.began") <= F.col("r.start")) & (F.col("r.start") < F.col("w.ended"))
    early = (
        edges.join(starts, "dst")
        .alias("r")
        .join(under_way.alias("w"), during, "left_semi")
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("early_runs"))
    )
    totals = starts.groupBy("dst").agg(F.count(F.lit(1)).alias("dst_runs"))
    return early.join(totals, "dst").select("src", "dst", "dst_runs", "early_runs")


def builds_read(edges: DataFrame, builds: DataFrame) -> DataFrame:
    """Which builds each build read: ``(src, dst)``, both numbers of builds.

    ``builds`` is ``(build, run_id, id, started_at, finished_at)``. A build of
    ``dst`` reads the last build of ``src`` finished when it starts, of several the
    one with the greatest run id. Builds and readers of a table meet day by day in
    order of time. Every day begins with the last build of the days before it, so
    no task has to sort a table's whole past.
    """
    none = F.lit(None).cast("bigint")
    done = builds.select(F.col("id").alias("table"), F.col("finished_at").alias("at"), "run_id", "build", none.alias("reader"))
    starts = builds.select(F.col("id").alias("dst"), F.col("started_at").alias("at"), F.col("build").alias("reader"))
    asked = edges.join(starts, "dst").select(F.col("src").alias("table"), "at", none.alias("run_id"), none.alias("build"), "reader")
    events = cut(done.unionByName(asked).withColumn("day", F.floor(F.unix_micros("at") / DAY_MICROS)))
    finished = F.when(F.col("build").isNotNull(), F.struct("at", "run_id", "build"))
    days = events.groupBy("table", "day").agg(F.max(finished).alias("last"))
    before = Window.partitionBy("table").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("table", "day", F.last("last", ignorenulls=True).over(before).alias("last")).where("last is not null")
    carried = carried.select("table", "last.at", "last.run_id", "last.build", none.alias("reader"), "day")
    so_far = Window.partitionBy("table", "day").orderBy("at", F.col("reader").isNotNull(), "run_id")
    read = F.last("build", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return events.unionByName(carried).select(read.alias("src"), F.col("reader").alias("dst")).dropna()


def table_freshness(edges: DataFrame, runs: DataFrame, builders: DataFrame) -> DataFrame:
    """How old the data in each table is: ``(id, run_id, built_at, data_as_of, oldest_table)``.

    A table's last build holds data from the builds it read, and from those that
    these read. ``data_as_of`` is the earliest start among all of them, and
    ``oldest_table`` the table that was built then. A build only reads builds that
    were finished before it, so cycles between tables do no harm.

    Tables are numbered by name, and builds by start and table. The oldest build is
    then the one with the least number, and only numbers are moved along the reads.
    """
    tables = builders.where("target is not null").distinct()
    names = cut(ranked(tables.select("target").distinct(), ["target"], "id"))
    good = runs.where("status = 'succeeded' and finished_at > started_at").join(tables.join(names, "target").select("path", "id"), "path")
    good = good.select("run_id", "id", "started_at", "finished_at").distinct()
    builds = cut(ranked(good, ["started_at", "id", "run_id"], "build"))
    for end in ("src", "dst"):
        edges = edges.join(names.withColumnsRenamed({"target": end, "id": f"{end}_id"}), end)
    links = cut(builds_read(edges.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")), builds))
    oldest = spread_least(links, builds.select(F.col("build").alias("id"), F.col("build").alias("label")))
    last = builds.groupBy("id").agg(F.max(F.struct("finished_at", "run_id", "build")).alias("last"))
    last = last.select("id", "last.*").join(oldest.select(F.col("id").alias("build"), "label"), "build")
    first = builds.select(F.col("build").alias("label"), F.col("started_at").alias("data_as_of"), F.col("id").alias("oldest"))
    named = last.join(first, "label").join(names, "id").join(names.select(F.col("id").alias("oldest"), F.col("target").alias("oldest_table")), "oldest")
    return named.select(F.col("target").alias("id"), "run_id", F.col("finished_at").alias("built_at"), "data_as_of", "oldest_table")


def build_triggers(finishes: DataFrame) -> DataFrame:
    """When all inputs of a table have been built anew: ``(id, trigger_no, triggered_at)``.

    ``finishes`` is ``(id, inputs, input, finished_at)``: a table, the number of
    its inputs, and when one of them was finished. A trigger comes once every input
    has a finish later than the trigger before. Each depends on the one before,
    so a table's finishes pass through one task, sorted and one by one; it holds
    only the names of the inputs finished since the last trigger.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, ready, number, last = None, set(), 0, None
        for batch in batches:
            found = []
            for name, inputs, source, at in zip(*(column.to_pylist() for column in batch.columns)):
                if name != table:
                    table, ready, number, last = name, set(), 0, None
                if last is not None and at <= last:
                    continue
                ready.add(source)
                if len(ready) == inputs:
                    ready, number, last = set(), number + 1, at
                    found.append((name, number, at))
            columns = zip(*found) if found else ([], [], [])
            types = (pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "trigger_no", "at"])

    rows = finishes.select("id", "inputs", "input", F.unix_micros("finished_at").alias("at"))
    found = map_arrow(rows.repartition("id").sortWithinPartitions("id", "at"), run, "id string, trigger_no bigint, at bigint")
    return found.select("id", "trigger_no", F.timestamp_micros("at").alias("triggered_at"))
