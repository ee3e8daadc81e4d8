"""Lineage: validate references against the catalog and pair them with targets.

The catalog check is one equi-join of all substituted tokens of the corpus
with the catalog's dotted names (a semi-join in spirit). Spark picks a
broadcast when the catalog side is measured small and a shuffle join
otherwise; adaptive skew handling splits a hot name, such as a calendar
table read by a tenth of all notebooks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineagewave.operators.extract import target_expression
from lineagewave.operators.variables import column_refs, refs_with_values, scan_notebooks, substitute_refs
from lineagewave.session import cut

# Markers of direct file reads, matched anywhere in a token, case-sensitively.
PATH_MARKERS = ("parquet.", "delta.")


def catalog_tables(catalog: DataFrame) -> DataFrame:
    """``full_name``: catalog, schema and table joined with dots, unchanged."""
    return catalog.select(F.concat_ws(".", "table_catalog", "table_schema", "table_name").alias("full_name"))


def validate_tables(srefs: DataFrame, catalog: DataFrame, case_sensitive: bool = True, keys: list[str] | None = None) -> DataFrame:
    """``(path, upstream)``: resolved tokens that name a catalog table, once per notebook.

    Exact comparison by default. With ``case_sensitive=False`` both sides are
    compared in lower case and ``upstream`` is the catalog's spelling; every
    catalog row sharing the lower-cased name gives its own row.
    """
    k = keys or ["path"]
    names = catalog_tables(catalog)
    if case_sensitive:
        tokens = srefs.select(*k, F.col("resolved").alias("full_name"))
        return tokens.join(names, "full_name").select(*k, F.col("full_name").alias("upstream")).distinct()
    tokens = srefs.select(*k, F.lower("resolved").alias("lk")).distinct()
    lowered = names.select("full_name", F.lower("full_name").alias("lk"))
    return tokens.join(lowered, "lk").select(*k, F.col("full_name").alias("upstream")).distinct()


def marker_filter(col: Column, markers=PATH_MARKERS) -> Column:
    cond = None
    for m in markers:
        c = col.contains(F.lit(m))
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def path_sources(srefs: DataFrame, markers=PATH_MARKERS, keys: list[str] | None = None) -> DataFrame:
    """``(path, upstream)``: resolved tokens containing a file-read marker; repeats stay."""
    k = keys or ["path"]
    return srefs.where(marker_filter(F.col("resolved"), markers)).select(*k, F.col("resolved").alias("upstream"))


def upstream_objects_from_refs(
    srefs: DataFrame, catalog: DataFrame, case_sensitive: bool = True, markers=PATH_MARKERS, keys: list[str] | None = None
) -> DataFrame:
    """``(path, upstream, kind)``: validated tables (``table``) and path sources (``path``)."""
    k = keys or ["path"]
    tables = validate_tables(srefs, catalog, case_sensitive, k).withColumn("kind", F.lit("table"))
    paths = path_sources(srefs, markers, k).withColumn("kind", F.lit("path"))
    return tables.unionByName(paths)


def upstream_objects(
    notebooks: DataFrame,
    catalog: DataFrame,
    seeds: bool = False,
    trim: bool = False,
    case_sensitive: bool = True,
    markers=PATH_MARKERS,
    keys: list[str] | None = None,
) -> DataFrame:
    """Everything each notebook reads, from its source text."""
    k = keys or ["path"]
    srefs = cut(substitute_refs(scan_notebooks(notebooks, seeds=seeds, trim=trim), k))
    return upstream_objects_from_refs(srefs, catalog, case_sensitive, markers, k)


def dependency_edges(
    notebooks: DataFrame,
    catalog: DataFrame,
    rules: DataFrame,
    seeds: bool = False,
    trim: bool = False,
    case_sensitive: bool = True,
    markers=PATH_MARKERS,
    with_path: bool = False,
) -> DataFrame:
    """``(src, dst)``: every upstream paired with the target of the notebook reading it.

    A bag: repeats stay, a notebook reading its own table gives ``src ==
    dst``, and unmapped notebooks give a null ``dst``. The target is
    computed in the same scan as the references, so this is a join with the
    catalog and nothing else.
    """
    nb = notebooks.withColumn("target", target_expression(rules, F.col("path")))
    keys = ["path", "target"]
    # The scan feeds both the catalog join and the path filter; cutting it
    # once keeps the text from being scanned twice.
    srefs = cut(substitute_refs(scan_notebooks(nb, seeds=seeds, trim=trim), keys))
    ups = upstream_objects_from_refs(srefs, catalog, case_sensitive, markers, keys)
    cols = [F.col("upstream").alias("src"), F.col("target").alias("dst")]
    if with_path:
        cols.append(F.col("path"))
    return ups.select(*cols)


def reads_by_catalog(upstreams: DataFrame) -> DataFrame:
    """``(path, catalog, tables)``: distinct catalog tables each notebook reads, per catalog."""
    tables = upstreams.where(F.col("kind") == "table")
    return tables.groupBy("path", F.substring_index("upstream", ".", 1).alias("catalog")).agg(
        F.countDistinct("upstream").alias("tables")
    )


def column_reads(notebooks: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(path, upstream, column_name)``: the columns of catalog tables that each notebook's queries read.

    Only columns written with a table alias count. ``*`` stands for all columns.
    """
    names = catalog_tables(catalog).withColumnRenamed("full_name", "upstream")
    refs = column_refs(notebooks).withColumnRenamed("resolved", "upstream")
    return refs.join(names, "upstream", "left_semi").select("path", "upstream", "column_name").distinct()


def reads_with_values(notebooks: DataFrame, catalog: DataFrame, values: dict[str, str]) -> DataFrame:
    """What each notebook would read if other parameter values were passed to its run.

    Returns ``(path, upstream, given, status)``: a catalog table that it reads
    now, the name it would read instead, and ``same``, ``found`` or ``missing``.
    """
    names = catalog_tables(catalog).distinct()
    pairs = refs_with_values(scan_notebooks(notebooks), values).withColumnRenamed("resolved", "upstream").distinct()
    now = pairs.join(names.withColumnRenamed("full_name", "upstream"), "upstream", "left_semi")
    there = names.select(F.col("full_name").alias("given"), F.lit("found").alias("known"))
    status = F.when(F.col("upstream") == F.col("given"), "same").otherwise(F.coalesce("known", F.lit("missing")))
    return now.join(there, "given", "left").select("path", "upstream", "given", status.alias("status"))
