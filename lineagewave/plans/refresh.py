"""Keep a dependency table current as notebooks are re-exported.

State lives in one folder:

* ``deps/<version>``: the dependency rows ``(src, dst, path)``;
* ``applied/<version>``: per path, the ``exported_at`` of the export that
  produced its current rows;
* ``quarantine/<version>``: export rows whose payload does not decode;
* ``commits``: one row for each committed version, with its number.

A run computes the changed paths (latest decodable export newer than the
applied one), recomputes only their rows, writes a new version next to the
old one and finally adds its row to ``commits``. A run that stops before that last
write leaves the previous version in force, and rerunning it recomputes the
same changes; applying the same exports again changes nothing, because no
export is newer than what ``applied`` records.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagewave.operators import lineage
from lineagewave.sources import exports as ex


def _version() -> str:
    return uuid.uuid4().hex[:16]


def _last_commit(spark, state_dir: str):
    """The row ``(version, number)`` of the last commit, or None before the first."""
    try:
        commits = spark.read.schema("version string, number bigint").parquet(f"{state_dir.rstrip('/')}/commits")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return commits.orderBy(F.col("number").desc()).first()


def _commit(spark, state_dir: str, version: str) -> None:
    last = _last_commit(spark, state_dir)
    row = (version, last.number + 1 if last else 0)
    spark.createDataFrame([row], "version string, number bigint").coalesce(1).write.mode("append").parquet(f"{state_dir}/commits")


def current_version(spark, state_dir: str) -> str | None:
    last = _last_commit(spark, state_dir)
    return last.version if last else None


def read_state(spark, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """The committed ``(deps, applied)`` tables."""
    base = state_dir.rstrip("/")
    v = current_version(spark, base)
    return spark.read.parquet(f"{base}/deps/{v}"), spark.read.parquet(f"{base}/applied/{v}")


def initialise(notebooks: DataFrame, catalog: DataFrame, rules: DataFrame, state_dir: str) -> DataFrame:
    """Start the state from a notebooks table; returns the dependency rows."""
    spark = notebooks.sparkSession
    base = state_dir.rstrip("/")
    v = _version()
    deps = lineage.dependency_edges(notebooks, catalog, rules, with_path=True)
    deps.write.parquet(f"{base}/deps/{v}")
    spark.createDataFrame([], "path string, exported_at timestamp").write.parquet(f"{base}/applied/{v}")
    _commit(spark, base, v)
    return spark.read.parquet(f"{base}/deps/{v}")


def apply_exports(exports: DataFrame, catalog: DataFrame, rules: DataFrame, state_dir: str) -> DataFrame:
    """Apply an export log to the state; returns the committed dependency rows.

    Undecodable payloads are quarantined and skipped. For every path whose
    latest decodable export is newer than the applied one, its rows are
    replaced as a whole by the rows of that source; paths new to the table
    are added. All other rows are carried over unchanged.
    """
    spark = exports.sparkSession
    base = state_dir.rstrip("/")
    deps, applied = read_state(spark, base)
    v = _version()
    ex.undecodable(exports).write.parquet(f"{base}/quarantine/{v}")
    latest = ex.latest_exports(exports, decodable_only=True)
    changed = (
        latest.join(applied.withColumnRenamed("exported_at", "applied_at"), "path", "left")
        .where(F.col("applied_at").isNull() | (F.col("exported_at") > F.col("applied_at")))
        .select("path", "content", "exported_at")
    )
    source, _ = ex.decoded(F.col("content"))
    changed_nb = changed.select("path", source.alias("source"))
    fresh = lineage.dependency_edges(changed_nb, catalog, rules, with_path=True)
    kept = deps.join(changed.select("path"), "path", "left_anti")
    kept.unionByName(fresh).select("src", "dst", "path").write.parquet(f"{base}/deps/{v}")
    new_applied = applied.join(changed.select("path"), "path", "left_anti").unionByName(changed.select("path", "exported_at"))
    new_applied.write.parquet(f"{base}/applied/{v}")
    _commit(spark, base, v)
    return spark.read.parquet(f"{base}/deps/{v}")
