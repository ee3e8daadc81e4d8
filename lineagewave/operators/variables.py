"""Notebook variables: collection, expansion, cycles and substitution.

Variables never cross notebooks, so each notebook's variables are gathered,
expanded and filled into its reference tokens inside its own row (see
:mod:`lineagewave.functions.text`). :func:`scan_notebooks` adds the array
columns once; the operators below explode the part they report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineagewave.functions import text as T
from lineagewave.operators.extract import found


def scan_notebooks(notebooks: DataFrame, seeds: bool = False, trim: bool = False) -> DataFrame:
    """Add the per-notebook scan columns to ``notebooks``.

    ``params`` (declared parameters), ``assigns`` (every assignment, in
    order), ``drefs`` (distinct references per block and clause), ``vars``
    (collected variables), ``rvars`` (expanded variables with status) and
    ``srefs`` (references with variables filled in). ``seeds`` also follows
    placeholders used in reference tokens when collecting; ``trim`` cuts
    trailing punctuation from tokens. The source column is dropped at the
    end, so nothing downstream carries the text.
    """
    src = F.col("source")
    df = notebooks.withColumn("params", T.declared_params(src)).withColumn("assigns", T.assignment_matches(src))
    df = df.withColumn("drefs", T.block_refs(T.split_blocks(src), distinct=True, trim=trim))
    seed_col = T.ref_seed_names(F.col("drefs")) if seeds else None
    df = df.withColumn("vars", T.collect_variables(F.col("params"), F.col("assigns"), seed_col))
    df = df.withColumn("rvars", T.resolve_variables(F.col("vars")))
    df = df.withColumn(
        "srefs",
        T.let(
            F.col("rvars"),
            lambda rv: F.transform(
                F.col("drefs"),
                lambda r: F.struct(
                    r["block_no"].alias("block_no"),
                    r["clause"].alias("clause"),
                    r["token"].alias("token"),
                    T.substitute_token(r["token"], rv).alias("resolved"),
                ),
            ),
        ),
    )
    return df.drop("source")


def _keys(keys: list[str] | None) -> list[str]:
    return keys or ["path"]


def collect_variables(scanned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(path, name, raw_value)``: parameters plus the assignments they need."""
    k = _keys(keys)
    return found(scanned, F.col("vars"), k, "v").select(*k, F.col("v.name").alias("name"), F.col("v.raw_value").alias("raw_value"))


def variable_refs(scanned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(path, name, needs)``: the distinct placeholder names in each value."""
    k = _keys(keys)
    v = collect_variables(scanned, k)
    names = F.array_distinct(T.placeholders(F.col("raw_value")))
    return found(v, names, [*k, "name"], "needs").drop("pos").distinct()


def resolve_variables(scanned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(path, name, value, status)`` with status ``ok``, ``unresolved`` or ``cyclic``."""
    k = _keys(keys)
    return found(scanned, F.col("rvars"), k, "v").select(
        *k, F.col("v.name").alias("name"), F.col("v.value").alias("value"), F.col("v.status").alias("status")
    )


def variable_cycles(scanned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(path, name)`` of variables on or depending on a placeholder cycle."""
    k = _keys(keys)
    return resolve_variables(scanned, k).where(F.col("status") == "cyclic").select(*k, "name")


def substitute_refs(scanned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(path, block_no, clause, token, resolved)`` for every distinct reference."""
    k = _keys(keys)
    return found(scanned, F.col("srefs"), k, "r").select(
        *k,
        F.col("r.block_no").cast("int").alias("block_no"),
        F.col("r.clause").alias("clause"),
        F.col("r.token").alias("token"),
        F.col("r.resolved").alias("resolved"),
    )


def written_tables(notebooks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(path, written)``: the distinct tables each notebook writes, variables filled in.

    A notebook that writes none, or has no source, gives one row with a null.
    """
    k = _keys(keys)
    scanned = scan_notebooks(notebooks.withColumn("writes", T.written_names(F.col("source"))))
    filled = T.let(F.col("rvars"), lambda rv: F.transform("writes", lambda name: T.substitute_token(name, rv)))
    return scanned.select(*k, F.explode_outer(F.array_distinct(filled)).alias("written"))


def column_refs(notebooks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(path, resolved, column_name)``: columns read through table aliases, variables filled into the tables' names."""
    k = _keys(keys)
    scanned = scan_notebooks(notebooks.withColumn("reads", T.alias_columns(F.col("source"))))

    def fill(read: Column, known: Column) -> Column:
        return F.struct(T.substitute_token(read["token"], known).alias("resolved"), read["columns"].alias("columns"))

    filled = T.let(F.col("rvars"), lambda known: F.transform("reads", lambda read: fill(read, known)))
    return found(scanned, filled, k, "r").select(*k, "r.resolved", F.explode("r.columns").alias("column_name"))


def refs_with_values(scanned: DataFrame, values: dict[str, str], keys: list[str] | None = None) -> DataFrame:
    """``(path, resolved, given)``: every reference as it is, and as it would be with other parameter values.

    ``values`` replaces the values of the declared parameters it names, as if
    they were passed to a run; notebooks that don't declare them stay the same.
    """
    k = _keys(keys)
    passed = F.create_map(*[F.lit(part) for item in values.items() for part in item])
    params = F.transform("params", lambda p: p.withField("raw_value", F.coalesce(F.try_element_at(passed, p["name"]), p["raw_value"])))
    known = T.resolve_variables(T.collect_variables(params, F.col("assigns")))

    def both(ref: Column, known: Column) -> Column:
        return F.struct(ref["resolved"].alias("resolved"), T.substitute_token(ref["token"], known).alias("given"))

    pairs = T.let(known, lambda known: F.transform("srefs", lambda ref: both(ref, known)))
    return found(scanned, F.array_distinct(pairs), k, "r").select(*k, "r.resolved", "r.given")
