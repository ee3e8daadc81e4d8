"""Session helpers: the shared work folder, lineage cuts and output folders.

Iterative jobs (closure, peeling, component labelling) cut their plan every
round so that the logical plan does not grow with the number of rounds, and
so that a lost executor recomputes from the last round instead of from round
zero. A cut is a reliable checkpoint in the shared folder the cluster names
in ``spark.checkpoint.dir``; the checkpointing job also counts the rows
through an observation, so the loop learns whether its frontier is empty
without another pass.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


#: Rows from which a shared layout gets another partition.
ROWS_PER_PARTITION = 50_000
#: Rows of a large table for each partition of a shuffle.
SHUFFLED_ROWS = 1_000_000


def work_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is a configuration error,
    because a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative graph jobs need a shared folder for their checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="lineagewave-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder beneath the shared work folder for one job run."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/lineagewave-out/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set session settings for the plans made inside the block."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _checkpoint(df: DataFrame, settings: dict[str, str] | None = None) -> DataFrame:
    """Write a reliable checkpoint, then drop the shuffle files that led to it."""
    clean = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with _settings(df.sparkSession, clean | (settings or {})):
        return df.select("*").checkpoint(eager=True)  # settings count for frames made under them


def cut_counted(df: DataFrame, name: str = "round") -> tuple[DataFrame, int]:
    """Checkpoint ``df`` reliably; return the cut frame and its row count.

    The count is an observation on the checkpointing job itself, so the
    loop learns the size of its frontier without another pass.
    """
    work_dir(df.sparkSession)
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    out = _checkpoint(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return out, int(obs.get["rows"])


def cut_observed(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` reliably and evaluate aggregate ``metrics`` in the same job."""
    work_dir(df.sparkSession)
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    out = _checkpoint(df.observe(obs, *[expr.alias(key) for key, expr in metrics.items()]))
    return out, dict(obs.get)


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for a layout that several rounds share: the session's number, or fewer for small tables."""
    return max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION)))


@contextmanager
def enough_partitions(spark: SparkSession, rows: int) -> Iterator[None]:
    """Let plans run inside the block shuffle into more partitions if ``rows`` are too many for the session's number.

    A task's memory then stays the same however large the table is. Spark merges
    partitions that turn out small.
    """
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // SHUFFLED_ROWS))
    with _settings(spark, {"spark.sql.shuffle.partitions": str(wanted)}):
        yield


def cut_laid_out(df: DataFrame, partitions: int, name: str = "round", **metrics) -> tuple[DataFrame, dict]:
    """As :func:`cut_observed`, but the result keeps the partitioning and order of its plan.

    Later joins and groups on the same keys, cut by this function with the same
    number of ``partitions``, then move only the other side. Spark knows a plan's
    layout only if it doesn't change while it runs, so such plans are not
    adaptive: the caller has to see that no key is hot.
    """
    work_dir(df.sparkSession)
    fixed = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    metrics = metrics or {"rows": F.count(F.lit(1))}
    out = _checkpoint(df.observe(obs, *[expr.alias(key) for key, expr in metrics.items()]), fixed)
    return out, dict(obs.get)


def store_observed(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, dict]:
    """As :func:`cut_observed`, but through a Parquet table in the shared work folder.

    A checkpoint keeps the size that Spark guessed for its plan, and the guess
    for a join is the product of both sides. A loop that joins its state with
    itself squares it in every round, until the number alone takes seconds to
    handle. A table's size is that of its files.
    """
    path = new_output_dir(df.sparkSession, name)
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    df.observe(obs, *[expr.alias(key) for key, expr in metrics.items()]).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), dict(obs.get)


def map_arrow(df: DataFrame, run, schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions of this library, which the Python workers may have to import.

    Workers look in the folder that this process imported the library from,
    besides their own paths, so a program may start anywhere.
    """
    known = df.sparkSession.sparkContext.environment
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if root not in known.get("PYTHONPATH", "").split(os.pathsep):
        known["PYTHONPATH"] = os.pathsep.join(filter(None, [known.get("PYTHONPATH"), root]))
    return df.mapInArrow(run, schema)


def cut(df: DataFrame, name: str = "round") -> DataFrame:
    """Checkpoint ``df`` reliably and return the cut frame."""
    work_dir(df.sparkSession)
    return _checkpoint(df)
