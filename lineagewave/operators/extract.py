"""Extraction from notebook sources: names, targets, parameters, blocks, references.

Every operator takes a notebooks DataFrame (``path``, ``source``) and
returns one row per match. Matching runs inside each notebook's row (see
:mod:`lineagewave.functions.text`), so these jobs are a scan and a
projection; only :func:`assignments`, which keeps the first match per name,
aggregates.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineagewave.functions import text as T


def found(df: DataFrame, array: Column, keys: list[str], name: str) -> DataFrame:
    """One row for each entry of a computed array: ``keys``, its place ``pos`` and the entry.

    An inner explode would make Spark first test whether the array is empty,
    and so compute it again; an outer one with a filter does not.
    """
    return df.select(*keys, F.posexplode_outer(array).alias("pos", name)).where(F.col("pos").isNotNull())


def notebook_names(notebooks: DataFrame) -> DataFrame:
    """The text after the last ``/`` of each path (the whole path if none)."""
    return notebooks.select("path", F.substring_index("path", "/", -1).alias("name"))


def target_expression(rules: DataFrame, path: Column) -> Column:
    """The target table of ``path`` under ordered naming ``rules``.

    The rule with the lowest priority whose needle occurs in the path wins;
    the target is its prefix followed by the notebook name. The rules are one
    array value, so the plan has the same size however many there are, and the
    notebooks are never joined or shuffled for this.
    """
    rows = [(r["needle"], r["prefix"]) for r in rules.select("priority", "needle", "prefix").orderBy("priority").collect()]
    known = F.from_json(F.lit(json.dumps(rows)), "array<array<string>>")
    first = F.get(F.filter(known, lambda rule: path.contains(rule[0])), F.lit(0))
    return F.concat(F.get(first, F.lit(1)), F.substring_index(path, "/", -1))


def target_tables(notebooks: DataFrame, rules: DataFrame) -> DataFrame:
    """``(path, target)``: the table each notebook builds, or null if unmapped."""
    return notebooks.select("path", target_expression(rules, F.col("path")).alias("target"))


def _explode_params(notebooks: DataFrame, arr: Column, kind: str | None, keys: list[str]) -> DataFrame:
    rows = found(notebooks, arr, keys, "p")
    kind_col = F.lit(kind) if kind else F.col("p.kind")
    return rows.select(
        *keys,
        F.col("pos").cast("int").alias("pos"),
        kind_col.alias("kind"),
        F.col("p.name").alias("name"),
        F.col("p.raw_value").alias("raw_value"),
    )


def widget_params(notebooks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(path, pos, kind, name, raw_value)`` for every text widget."""
    return _explode_params(notebooks, T.widget_matches(F.col("source")), "widget", keys or ["path"])


def conf_params(notebooks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(path, pos, kind, name, raw_value)`` for every variable setting."""
    return _explode_params(notebooks, T.conf_matches(F.col("source")), "conf", keys or ["path"])


def declared_params(notebooks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """All widgets then all settings, ``pos`` counting across both."""
    return _explode_params(notebooks, T.declared_params(F.col("source")), None, keys or ["path"])


def assignments(notebooks: DataFrame) -> DataFrame:
    """``(path, name, raw_value)``: the first value assigned to each name."""
    rows = found(notebooks, T.assignment_matches(F.col("source")), ["path"], "a")
    return rows.groupBy("path", F.col("a.name").alias("name")).agg(
        F.min_by(F.col("a.raw_value"), F.col("pos")).alias("raw_value")
    )


def split_blocks(notebooks: DataFrame) -> DataFrame:
    """``(path, block_no, text)``: the blocks in which references are searched."""
    return found(notebooks, T.split_blocks(F.col("source")), ["path"], "text").select(
        "path", F.col("pos").cast("int").alias("block_no"), "text"
    )


def _explode_refs(notebooks: DataFrame, refs: Column, keys: list[str]) -> DataFrame:
    return found(notebooks, refs, keys, "r").select(
        *keys, F.col("r.block_no").cast("int").alias("block_no"), F.col("r.clause").alias("clause"), F.col("r.token").alias("token")
    )


def extract_refs(notebooks: DataFrame, trim: bool = False, keys: list[str] | None = None) -> DataFrame:
    """``(path, block_no, clause, token)`` for every FROM, JOIN and spark.table match."""
    refs = T.block_refs(T.split_blocks(F.col("source")), distinct=False, trim=trim)
    return _explode_refs(notebooks, refs, keys or ["path"])


def distinct_refs(notebooks: DataFrame, trim: bool = False, keys: list[str] | None = None) -> DataFrame:
    """As :func:`extract_refs`, with repeats removed within one block and clause."""
    refs = T.block_refs(T.split_blocks(F.col("source")), distinct=True, trim=trim)
    return _explode_refs(notebooks, refs, keys or ["path"])
