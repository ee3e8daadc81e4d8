"""Reading the workload's input tables with their schemas checked on entry.

Each input is a Parquet table named after the relation. ``load`` reads it,
selects exactly the expected columns (so the scan reads only those) and
fails early with a clear message when a column is missing or has an
incompatible type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Expected columns of every input relation, by table name.
SCHEMAS: dict[str, T.StructType] = {
    "notebooks": T.StructType([T.StructField("path", T.StringType()), T.StructField("source", T.StringType())]),
    "exports": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("content", T.StringType()),
            T.StructField("exported_at", T.TimestampType()),
        ]
    ),
    "target_rules": T.StructType(
        [
            T.StructField("priority", T.IntegerType()),
            T.StructField("needle", T.StringType()),
            T.StructField("prefix", T.StringType()),
        ]
    ),
    "catalog_listing": T.StructType(
        [
            T.StructField("table_catalog", T.StringType()),
            T.StructField("table_schema", T.StringType()),
            T.StructField("table_name", T.StringType()),
        ]
    ),
    "notebook_runs": T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("started_at", T.TimestampType()),
            T.StructField("finished_at", T.TimestampType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    "job_edges": T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())]),
    "task_edges": T.StructType([T.StructField("src", T.StringType()), T.StructField("dst", T.StringType())]),
    "vertex_attrs": T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
        ]
    ),
}

_COMPATIBLE = {
    (T.TimestampNTZType, T.TimestampType),
    (T.IntegerType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ByteType, T.IntegerType),
}


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Select and cast ``expected``'s columns from ``df``; raise if any is missing.

    Only widening casts are allowed (for example int to bigint); anything
    else is reported as a schema error rather than silently converted.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in expected.fields:
        if f.name not in have:
            raise ValueError(f"{name}: missing column {f.name!r}; found {sorted(have)}")
        got = have[f.name]
        if type(got) is not type(f.dataType) and (type(got), type(f.dataType)) not in _COMPATIBLE:
            raise ValueError(f"{name}: column {f.name!r} has type {got.simpleString()}, expected {f.dataType.simpleString()}")
        col = df[f.name]
        cols.append(col if type(got) is type(f.dataType) else col.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``tables_dir`` with its schema checked."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return check_schema(df, SCHEMAS[name], name)
