"""Column expressions that scan one notebook's source inside its row.

A notebook's parameters, assignments, blocks and references all come from
its own text, and its variables never cross notebooks, so the whole scan is
a chain of built-in array and higher-order functions evaluated row by row:
no shuffle, no Python worker. Work per row is bounded by the size of that
row's text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineagewave.functions import patterns as P

PARAM_TYPE = "array<struct<name:string,raw_value:string>>"
ASSIGN_TYPE = "array<struct<name:string,raw_value:string>>"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Lambdas that refer to an outer column would otherwise let the optimizer
    inline that column's whole expression into the lambda, re-evaluating it
    for every array element.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _matches(src: Column, pattern: str, groups: int) -> Column:
    """All matches of ``pattern`` as an array of structs of its groups."""
    arrays = [F.regexp_extract_all(src, F.lit(pattern), g) for g in range(1, groups + 1)]
    return F.arrays_zip(*arrays)


def widget_matches(src: Column) -> Column:
    """Text widgets in source order: ``array<struct<name, raw_value>>``."""
    return _matches(src, P.WIDGET_TEXT, 2).cast(PARAM_TYPE)


def conf_matches(src: Column) -> Column:
    """Variable settings in source order: ``array<struct<name, raw_value>>``."""
    return _matches(src, P.CONF_VARIABLE, 2).cast(PARAM_TYPE)


def declared_params(src: Column) -> Column:
    """All widgets, then all settings: ``array<struct<pos, kind, name, raw_value>>``."""
    tagged = F.concat(
        F.transform(widget_matches(src), lambda p: F.struct(F.lit("widget").alias("kind"), p["name"].alias("name"), p["raw_value"].alias("raw_value"))),
        F.transform(conf_matches(src), lambda p: F.struct(F.lit("conf").alias("kind"), p["name"].alias("name"), p["raw_value"].alias("raw_value"))),
    )
    return F.transform(
        tagged,
        lambda p, i: F.struct(i.alias("pos"), p["kind"].alias("kind"), p["name"].alias("name"), p["raw_value"].alias("raw_value")),
    )


def clean_assigned_value(v: Column) -> Column:
    """Drop a leading ``f`` before a quote, then one quote at each end."""
    v = F.regexp_replace(v, F.lit(r"^f(?=['\"])"), F.lit(""))
    v = F.regexp_replace(v, F.lit(r"^['\"]"), F.lit(""))
    return F.regexp_replace(v, F.lit(r"['\"]\z"), F.lit(""))


def assignment_matches(src: Column) -> Column:
    """Every assignment in source order, values cleaned: ``array<struct<name, raw_value>>``."""
    raw = _matches(src, P.ASSIGNMENT, 2).cast(ASSIGN_TYPE)
    return F.transform(raw, lambda a: F.struct(a["name"].alias("name"), clean_assigned_value(a["raw_value"]).alias("raw_value")))


def placeholders(v: Column) -> Column:
    """Names of the placeholders in ``v``, in order, repeats kept."""
    return F.regexp_extract_all(v, F.lit(P.PLACEHOLDER), 1)


def split_blocks(src: Column) -> Column:
    """The source cut at block separators; empty blocks stay."""
    return F.split(src, P.BLOCK_SEPARATOR, -1)


def trim_token(t: Column) -> Column:
    """Cut trailing ``)``, ``,`` and quotes left by lexical matching."""
    return F.regexp_replace(t, F.lit(P.TRAILING_PUNCTUATION), F.lit(""))


def block_refs(blocks: Column, distinct: bool = False, trim: bool = False) -> Column:
    """Candidate names of every block: ``array<struct<block_no, clause, token>>``.

    With ``distinct`` a token found twice by one clause in one block is kept
    once; with ``trim`` trailing punctuation is cut first and tokens that
    become empty are dropped.
    """
    clauses = [("from", P.FROM_CLAUSE), ("join", P.JOIN_CLAUSE), ("table", P.TABLE_CALL)]

    def tagger(i: Column, name: str):
        return lambda t: F.struct(i.alias("block_no"), F.lit(name).alias("clause"), t.alias("token"))

    def per_block(b: Column, i: Column) -> Column:
        parts = []
        for name, pattern in clauses:
            tokens = F.regexp_extract_all(b, F.lit(pattern), 1)
            if trim:
                tokens = F.filter(F.transform(tokens, trim_token), lambda t: t != F.lit(""))
            if distinct:
                tokens = F.array_distinct(tokens)
            parts.append(F.transform(tokens, tagger(i, name)))
        return F.concat(*parts)

    return F.flatten(F.transform(blocks, per_block))


def written_names(src: Column) -> Column:
    """Names of the tables a source writes, as spelled there; repeats stay."""
    return F.concat(*[F.regexp_extract_all(src, F.lit(p), 1) for p in (P.WRITE_CALL, P.WRITE_STATEMENT)])


def alias_columns(src: Column) -> Column:
    """Columns that queries read through table aliases: ``array<struct<token, columns>>``.

    ``token`` is the table as spelled in the source. Columns are in lower case.
    """

    def lowered(match: Column) -> Column:
        return F.struct(F.lower(match["alias"]).alias("alias"), F.lower(match["name"]).alias("name"))

    def of_query(query: Column) -> Column:
        named = _matches(query, P.ALIAS_COLUMN, 2).cast("array<struct<alias:string,name:string>>")
        tables = F.concat(_matches(query, P.FROM_ALIAS, 2), _matches(query, P.JOIN_ALIAS, 2)).cast("array<struct<token:string,alias:string>>")

        def read(table: Column, columns: Column) -> Column:
            own = F.filter(columns, lambda c: c["alias"] == F.lower(table["alias"]))
            return F.struct(table["token"].alias("token"), F.transform(own, lambda c: c["name"]).alias("columns"))

        return let(F.array_distinct(F.transform(named, lowered)), lambda columns: F.transform(tables, lambda t: read(t, columns)))

    reads = F.flatten(F.transform(F.split(src, P.QUERY_SEPARATOR, -1), of_query))
    return F.filter(reads, lambda r: F.size(r["columns"]) > 0)


def last_per_name(params: Column) -> Column:
    """Keep, for every name, only its last entry (the greatest position)."""
    return let(
        params,
        lambda ps: F.filter(ps, lambda p, i: ~F.exists(F.slice(ps, i + 2, F.size(ps)), lambda q: q["name"] == p["name"])),
    )


def _first_value(assigns: Column, name: Column) -> Column:
    """Value of the first assignment to ``name``, or null."""
    return F.get(F.filter(assigns, lambda a: a["name"] == name), 0)["raw_value"]


def ref_seed_names(refs: Column) -> Column:
    """Placeholder names used in reference tokens.

    ``{k}`` and ``${k}`` give ``k``; ``${var.k}`` gives both ``var.k`` and ``k``.
    """
    names = F.flatten(
        F.transform(
            refs,
            lambda r: F.concat(placeholders(r["token"]), F.regexp_extract_all(r["token"], F.lit(P.DOLLAR_VAR_PREFIXED), 1)),
        )
    )
    return F.array_distinct(names)


def collect_variables(params: Column, assigns: Column, seeds: Column | None = None) -> Column:
    """A notebook's variables: ``array<struct<name, raw_value>>``.

    Parameters first (one per name, the last declaration winning), then the
    assignments reachable through placeholders, transitively, from the values
    of all declarations, overridden ones included, and from ``seeds``. A
    parameter hides an assignment of the same name; of repeated assignments the first counts. The
    reachability loop runs at most once per assignment and stops doing work
    as soon as its frontier is empty.
    """
    plast_expr = last_per_name(F.transform(params, lambda p: F.struct(p["name"].alias("name"), p["raw_value"].alias("raw_value"))))
    used = F.flatten(F.transform(params, lambda p: placeholders(p["raw_value"])))
    seeds_expr = F.array_distinct(used if seeds is None else F.concat(used, seeds))
    bundle = F.struct(plast_expr.alias("plast"), assigns.alias("assigns"), seeds_expr.alias("seeds"))

    def body(b: Column) -> Column:
        plast, asg = b["plast"], b["assigns"]
        return let(F.transform(plast, lambda p: p["name"]), lambda pnames: _collect(plast, pnames, asg, b["seeds"]))

    return let(bundle, body)


def _collect(plast: Column, pnames: Column, assigns: Column, start: Column) -> Column:
    def expand(state: Column, _i: Column) -> Column:
        frontier = F.filter(state["frontier"], lambda n: ~F.array_contains(pnames, n))
        new = F.array_distinct(
            F.flatten(F.transform(frontier, lambda n: F.coalesce(placeholders(_first_value(assigns, n)), F.array().cast("array<string>"))))
        )
        return F.struct(
            F.array_union(state["acc"], new).alias("acc"),
            F.array_except(new, state["acc"]).alias("frontier"),
        )

    init = F.struct(start.alias("acc"), start.alias("frontier"))
    rounds = F.sequence(F.lit(0), F.size(assigns))
    reached = F.aggregate(rounds, init, expand)["acc"]
    names = F.filter(
        reached,
        lambda n: ~F.array_contains(pnames, n) & F.exists(assigns, lambda a: a["name"] == n),
    )
    assigned = F.transform(names, lambda n: F.struct(n.alias("name"), _first_value(assigns, n).alias("raw_value")))
    return F.concat(plast, assigned)


def _lookup(state: Column, name: Column, field: str) -> Column:
    return F.get(F.filter(state, lambda s: s["name"] == name), 0)[field]


def _fill_placeholders(text: Column, value_of) -> Column:
    """Replace every ``{k}`` that ``value_of(k)`` knows; keep the rest as written."""
    tokens = F.regexp_extract_all(text, F.lit(P.PLACEHOLDER_TOKENS), 0)

    def one(t: Column) -> Column:
        is_ph = (F.length(t) >= 2) & t.startswith("{")
        name = F.substring(t, F.lit(2), F.length(t) - 2)
        return F.when(is_ph, F.coalesce(value_of(name), t)).otherwise(t)

    return F.array_join(F.transform(tokens, one), "")


def resolve_variables(variables: Column) -> Column:
    """See :func:`_resolve`; ``variables`` is evaluated once per row."""
    return let(variables, _resolve)


def _resolve(variables: Column) -> Column:
    """Expand placeholders in every value: ``array<struct<name, raw_value, value, status>>``.

    In each round, a variable whose known placeholders all name finished
    variables is expanded from their values; ``status`` is ``ok``, or
    ``unresolved`` when an unknown placeholder remains, or ``cyclic`` when
    it depends on a cycle (then ``value`` is the raw value). Variables still
    waiting after as many rounds as there are variables lie on a cycle or
    depend on one. Values are inserted literally and never rescanned, so
    cyclic values cannot grow.
    """
    names = F.transform(variables, lambda v: v["name"])
    init = F.transform(
        variables,
        lambda v: F.struct(
            v["name"].alias("name"),
            v["raw_value"].alias("raw_value"),
            F.array_distinct(F.filter(placeholders(v["raw_value"]), lambda n: F.array_contains(names, n))).alias("needs"),
            F.lit(None).cast("string").alias("value"),
            F.lit("pending").alias("status"),
        ),
    )

    def step(state: Column, _i: Column) -> Column:
        def advance(v: Column) -> Column:
            ready = F.forall(v["needs"], lambda n: _lookup(state, n, "status") != F.lit("pending"))
            cyclic = F.exists(v["needs"], lambda n: _lookup(state, n, "status") == F.lit("cyclic"))
            filled = _fill_placeholders(v["raw_value"], lambda n: _lookup(state, n, "value"))
            status = F.when(filled.rlike(P.PLACEHOLDER), F.lit("unresolved")).otherwise(F.lit("ok"))
            return (
                F.when(v["status"] != F.lit("pending"), v)
                .when(
                    ready & cyclic,
                    F.struct(
                        v["name"].alias("name"),
                        v["raw_value"].alias("raw_value"),
                        v["needs"].alias("needs"),
                        v["raw_value"].alias("value"),
                        F.lit("cyclic").alias("status"),
                    ),
                )
                .when(
                    ready,
                    F.struct(
                        v["name"].alias("name"),
                        v["raw_value"].alias("raw_value"),
                        v["needs"].alias("needs"),
                        filled.alias("value"),
                        status.alias("status"),
                    ),
                )
                .otherwise(v)
            )

        return F.transform(state, advance)

    done = F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(variables), F.lit(1))), init, step)
    return F.transform(
        done,
        lambda v: F.struct(
            v["name"].alias("name"),
            v["raw_value"].alias("raw_value"),
            F.when(v["status"] == F.lit("pending"), v["raw_value"]).otherwise(v["value"]).alias("value"),
            F.when(v["status"] == F.lit("pending"), F.lit("cyclic")).otherwise(v["status"]).alias("status"),
        ),
    )


def substitute_token(token: Column, resolved: Column) -> Column:
    """Fill variables into one reference token.

    First every ``${...}`` is replaced, ``$`` and braces consumed:
    ``${var.k}`` by variable ``var.k`` if it exists, else ``k``; ``${k}`` by
    ``k``. Then every remaining ``{k}`` outside the inserted values is
    replaced by ``k``. Unknown names stay as written.
    """

    def value_of(n: Column) -> Column:
        return _lookup(resolved, n, "value")

    def dollar(t: Column) -> Column:
        is_ph = (F.length(t) >= 3) & t.startswith("${") & t.endswith("}")
        name = F.substring(t, F.lit(3), F.length(t) - 3)
        short = F.when(name.startswith("var."), value_of(F.substring(name, F.lit(5), F.length(name)))).otherwise(F.lit(None))
        val = F.coalesce(value_of(name), short)
        return F.when(is_ph, val)

    # Texts between inserted values stay whole, so a placeholder may reach over an unknown ``${...}``.
    parts = F.transform(F.regexp_extract_all(token, F.lit(P.DOLLAR_TOKENS), 0), lambda t: F.struct(t.alias("text"), dollar(t).alias("value")))
    none = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))

    def add(state: Column, part: Column) -> Column:
        closed = F.concat(state["done"], _fill_placeholders(state["open"], value_of), part["value"])
        return F.when(part["value"].isNull(), F.struct(state["done"].alias("done"), F.concat(state["open"], part["text"]).alias("open"))).otherwise(
            F.struct(closed.alias("done"), F.lit("").alias("open"))
        )

    return F.aggregate(parts, none, add, lambda state: F.concat(state["done"], _fill_placeholders(state["open"], value_of)))
