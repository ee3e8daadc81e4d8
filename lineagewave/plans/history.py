"""The history of what each notebook reads, kept from an export log.

The state is a folder ``versions`` with one row for each decodable export:
its path, its time and the distinct objects that its source reads. A run adds
rows for exports that the folder doesn't hold yet, whatever their time, and
the periods are worked out from all rows. So late exports fall into place, and
applying a log again, in parts or after a stop, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineagewave.operators import lineage
from lineagewave.sources import exports as ex

VERSION = ["path", "exported_at"]
VERSIONS_SCHEMA = "path string, exported_at timestamp, upstreams array<string>"


def apply_exports(exports: DataFrame, catalog: DataFrame, state_dir: str) -> DataFrame:
    """Add the exports that are new to the saved versions; returns all versions."""
    spark = exports.sparkSession
    folder = f"{state_dir.rstrip('/')}/versions"
    # An empty write makes the folder on the first run and adds no rows later.
    spark.createDataFrame([], VERSIONS_SCHEMA).write.mode("append").parquet(folder)
    saved = spark.read.schema(VERSIONS_SCHEMA).parquet(folder)
    new = ex.decode_sources(exports).where("decode_ok").select(*VERSION, "source").join(saved.select(*VERSION), VERSION, "left_anti")
    reads = lineage.upstream_objects(new, catalog, keys=VERSION).groupBy(*VERSION).agg(F.collect_set("upstream").alias("upstreams"))
    rows = new.select(*VERSION).distinct().join(reads, VERSION, "left")
    rows.select(*VERSION, F.coalesce("upstreams", F.array().cast("array<string>")).alias("upstreams")).write.mode("append").parquet(folder)
    return spark.read.schema(VERSIONS_SCHEMA).parquet(folder).dropDuplicates(VERSION)


def periods(versions: DataFrame) -> DataFrame:
    """``(path, upstream, valid_from, valid_to)`` of every unbroken series of versions with an upstream.

    ``valid_to`` is the time of the version that ends the series, null if it
    still holds.
    """
    by_time = Window.partitionBy("path").orderBy("exported_at")
    placed = versions.select(
        "path",
        "exported_at",
        F.row_number().over(by_time).alias("place"),
        F.lead("exported_at").over(by_time).alias("next_at"),
        "upstreams",
    )
    held = placed.select("path", "exported_at", "place", "next_at", F.explode("upstreams").alias("upstream"))
    # Within a series, the place among all versions and that among those with the upstream rise together.
    series = F.col("place") - F.row_number().over(Window.partitionBy("path", "upstream").orderBy("place"))
    return (
        held.withColumn("series", series)
        .groupBy("path", "upstream", "series")
        .agg(F.min("exported_at").alias("valid_from"), F.max_by("next_at", "place").alias("valid_to"))
        .drop("series")
    )
