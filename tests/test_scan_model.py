"""The notebook scan against a plain-Python model, on the sf0.01 and odd tables.

The model below reads each notebook character by character, as the rules are
told in words, one notebook at a time; the Spark jobs must give exactly the same
rows. It is a brute-force check for the tests only.
"""

import os
from collections import Counter

import pytest

from lineagewave.operators import extract, lineage, variables
from lineagewave.sources.tables import load

ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def is_word(c):
    return c.isalnum() or c == "_"


def skip(text, at, test):
    """The first place from ``at`` whose character fails ``test``."""
    while at < len(text) and test(text[at]):
        at += 1
    return at


def until(text, at, stops):
    return skip(text, at, lambda c: c not in stops)


def occurrences(source, start, read):
    """What ``read`` finds behind each ``start``, any case; it returns (value, end) or None."""
    low, at, found = source.translate(ASCII_LOWER), 0, []
    while (at := low.find(start, at)) >= 0:
        hit = read(source, at + len(start))
        if hit:
            found.append(hit[0])
        at = hit[1] if hit else at + 1
    return found


def read_widget(s, at):
    end = until(s, at, '"')
    value = skip(s, end + 2, str.isspace)
    if end == at or s[end : end + 2] != '",' or s[value : value + 1] != '"':
        return None
    close = until(s, value + 1, '"')
    return ((s[at:end], s[value + 1 : close]), close + 2) if close > value + 1 and s[close : close + 2] == '")' else None


def read_setting(s, at):
    end = until(s, at, '"')
    value = skip(s, end + 2, str.isspace)
    if "var" not in s[at:end].lower() or s[end : end + 2] != '",' or s[value : value + 2] != "f'":
        return None
    close = until(s, value + 2, "'")
    return ((s[at:end], s[value + 2 : close]), close + 1) if close < len(s) else None


def read_name(s, at):
    start = skip(s, at, str.isspace)
    end = skip(s, start, lambda c: not c.isspace() and c != ";")
    return (s[start:end], end) if start > at and end > start else None


def read_table_call(s, at):
    at = skip(s, at, str.isspace)
    if s[at : at + 1] != "(":
        return None
    at = skip(s, at + 1, str.isspace)
    at += s[at : at + 1] in ("f", "F")
    end = until(s, at + 1, "'\"")
    close = skip(s, end + 1, str.isspace)
    good = s[at : at + 1] in ("'", '"') and end > at + 1 and end < len(s) and s[close : close + 1] == ")"
    return (s[at + 1 : end], close + 1) if good else None


CLAUSES = [("from", "from", read_name), ("join", "join", read_name), ("table", "spark.table", read_table_call)]


def assigned(s):
    """``(name, value)`` around every equals sign that follows a word."""
    at, found = 0, []
    while (sign := s.find("=", at)) >= 0:
        end = sign
        while end > at and s[end - 1].isspace():
            end -= 1
        start = end
        while start > at and is_word(s[start - 1]):
            start -= 1
        value = skip(s, sign + 1, str.isspace)
        # Only spaces before the end of the statement: the last of them is the value.
        while value > sign + 1 and (value == len(s) or s[value] in ";\n"):
            value -= 1
        stop = until(s, value, ";\n")
        at = sign + 1
        if start < end and stop > value and value > sign:
            found.append((s[start:end], s[value:stop]))
            at = stop
    return found


def split_source(s):
    blocks, at = [], 0
    while True:
        cuts = [(s.find(mark, at), len(mark)) for mark in ("# COMMAND ----------", "\n--")]
        cuts = [c for c in cuts if c[0] >= 0]
        if not cuts:
            return [*blocks, s[at:]]
        where, size = min(cuts)
        blocks.append(s[at:where])
        at = where + size


def braces(text, opening="{"):
    """``(start, end, name)`` of every name in braces."""
    at, found = 0, []
    while (start := text.find(opening, at)) >= 0 and (end := text.find("}", start)) >= 0:
        found.append((start, end + 1, text[start + len(opening) : end]))
        at = end + 1
    return found


def names_in(text):
    return [name for _, _, name in braces(text)]


def fill(text, value_of):
    out, at = "", 0
    for start, end, name in braces(text):
        value = value_of(name)
        out += text[at:start] + (text[start:end] if value is None else value)
        at = end
    return out + text[at:]


def clean(v):
    v = v[1:] if v[:1] == "f" and v[1:2] in ("'", '"') else v
    v = v[1:] if v[:1] in ("'", '"') else v
    return v[:-1] if v[-1:] in ("'", '"') else v


def model(source):
    params = [("widget", n, v) for n, v in occurrences(source, 'dbutils.widgets.text("', read_widget)]
    params += [("conf", n, v) for n, v in occurrences(source, 'spark.conf.set("', read_setting)]
    first = {}
    for n, v in assigned(source):
        first.setdefault(n, clean(v))
    blocks = split_source(source)
    refs = []
    for i, b in enumerate(blocks):
        for clause, start, read in CLAUSES:
            for tok in dict.fromkeys(occurrences(b, start, read)):
                refs.append((i, clause, tok))
    last = {}
    for _, n, v in params:
        last[n] = v
    found, todo = set(), [m for _, _, v in params for m in names_in(v)]
    while todo:
        n = todo.pop()
        if n in found:
            continue
        found.add(n)
        if n in first and n not in last:
            todo.extend(names_in(first[n]))
    var = dict(last)
    for n in found:
        if n in first and n not in last:
            var[n] = first[n]
    needs = {n: {m for m in names_in(v) if m in var} for n, v in var.items()}
    on_cycle = set()
    for n in var:
        seen, stack = set(), list(needs[n])
        while stack:
            m = stack.pop()
            if m == n:
                on_cycle.add(n)
                break
            if m not in seen:
                seen.add(m)
                stack.extend(needs[m])
    cyclic = {n for n in var if n in on_cycle or any(m in on_cycle for m in reach(n, needs))}
    values = {}

    def value(n):
        if n not in values:
            values[n] = fill(var[n], lambda m: value(m) if m in var else None)
        return values[n]

    resolved = {}
    for n in var:
        if n in cyclic:
            resolved[n] = (var[n], "cyclic")
        else:
            v = value(n)
            resolved[n] = (v, "unresolved" if names_in(v) else "ok")
    vals = {n: v for n, (v, _) in resolved.items()}

    def substitute(tok):
        segments, pending, pos = [], "", 0
        for start, end, name in braces(tok, "${"):
            pending += tok[pos:start]
            rep = vals.get(name)
            if rep is None and name.startswith("var."):
                rep = vals.get(name[4:])
            if rep is None:
                pending += tok[start:end]
            else:
                segments += [(pending, False), (rep, True)]
                pending = ""
            pos = end
        segments.append((pending + tok[pos:], False))
        out = []
        for text, inserted in segments:
            out.append(text if inserted else fill(text, vals.get))
        return "".join(out)

    subs = [(b, c, t, substitute(t)) for b, c, t in refs]
    return params, first, blocks, refs, var, resolved, subs


def reach(n, needs):
    seen, stack = set(), list(needs[n])
    while stack:
        m = stack.pop()
        if m not in seen:
            seen.add(m)
            stack.extend(needs[m])
    return seen


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, spark, tables_root):
    d = os.path.join(tables_root, request.param)
    nb = load(spark, d, "notebooks")
    rows = [(r["path"], r["source"]) for r in nb.collect() if r["source"] is not None]
    models = {p: model(s) for p, s in rows}
    return d, nb, models


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_params_and_assignments(spark, corpus):
    _, nb, models = corpus
    want = bag((p, i, k, n, v) for p, m in models.items() for i, (k, n, v) in enumerate(m[0]))
    assert bag(extract.declared_params(nb).collect()) == want
    want_a = bag((p, n, v) for p, m in models.items() for n, v in m[1].items())
    assert bag(extract.assignments(nb).collect()) == want_a


def test_blocks_and_refs(spark, corpus):
    _, nb, models = corpus
    want = bag((p, i, b) for p, m in models.items() for i, b in enumerate(m[2]))
    assert bag(extract.split_blocks(nb).collect()) == want
    want_r = bag((p, b, c, t) for p, m in models.items() for b, c, t in m[3])
    assert bag(extract.distinct_refs(nb).collect()) == want_r


def test_variables_and_substitution(spark, corpus):
    _, nb, models = corpus
    sc = variables.scan_notebooks(nb)
    want_v = bag((p, n, v) for p, m in models.items() for n, v in m[4].items())
    assert bag(variables.collect_variables(sc).collect()) == want_v
    want_r = bag((p, n, v, s) for p, m in models.items() for n, (v, s) in m[5].items())
    assert bag(variables.resolve_variables(sc).collect()) == want_r
    want_s = bag((p, b, c, t, r) for p, m in models.items() for b, c, t, r in m[6])
    assert bag(variables.substitute_refs(sc).collect()) == want_s


def test_upstreams(spark, corpus):
    d, nb, models = corpus
    cat = load(spark, d, "catalog_listing")
    names = {f"{r[0]}.{r[1]}.{r[2]}" for r in cat.collect()}
    want = Counter()
    for p, m in models.items():
        for t in {r for _, _, _, r in m[6] if r in names}:
            want[(p, t, "table")] += 1
        for _, _, _, r in m[6]:
            if "parquet." in r or "delta." in r:
                want[(p, r, "path")] += 1
    assert bag(lineage.upstream_objects(nb, cat).collect()) == want
