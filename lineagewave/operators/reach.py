"""Reachability jobs: closure, levels, cycles, reduction and components.

All of them are loops of joins over an edge table whose endpoints are
already a simple graph (see :func:`lineagewave.operators.graph.simple_edges`).
Each round is cut by writing it to the shared work folder (see
:mod:`lineagewave.session`), and the only thing a round returns to the
Spark driver is the size of its frontier. No round
limit silently truncates a result: every loop either reaches its fixed
point or raises.

Loops that follow edges lay them out by source once (:class:`OutEdges`), and
keep what they know by its own key. A round then moves only the rows that it
extends and those that it finds.

Scale notes. Rounds are bounded by path lengths (a semi-naive closure needs
as many rounds as the longest shortest path; peeling as many as the longest
path), never by the number of vertices. The edges of a hub vertex, such as a
shared root job that is the source of a tenth of all edges, are laid out in
several parts, so no task has much more than its share; aggregations are
partial before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineagewave.operators.blocks import Blocks, search_blocks, split_blocks
from lineagewave.operators.graph import graph_vertices
from lineagewave.session import cut, cut_counted, cut_laid_out, enough_partitions, partitions_for, store_observed


class CyclicGraphError(ValueError):
    """Raised by jobs that need an acyclic graph; names sample cycle vertices."""

    def __init__(self, sample: list):
        self.sample = sample
        super().__init__(f"the graph holds a directed cycle; vertices on a cycle include {sample}")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _check_rounds(k: int, max_rounds: int | None, what: str) -> None:
    if max_rounds is not None and k > max_rounds:
        raise RuntimeError(f"{what} did not converge within {max_rounds} rounds")


@dataclass
class OutEdges:
    """Edges laid out by their source, for loops that follow them round after round.

    ``table`` is ``(src, part, dst, fan, ...)`` in ``partitions`` partitions by
    source and part. A vertex with more edges than a partition's fair share has
    them in several parts, told apart by a hash of the target; ``fan`` is the
    number of parts of the target's own edges. ``hot`` lists the vertices with
    two parts or more. There are fewer of them than partitions.
    """

    table: DataFrame
    hot: DataFrame
    partitions: int

    def with_fan(self, vertices: DataFrame) -> DataFrame:
        """Add the number of parts in which each vertex (``id``) has its edges."""
        return _with_fan(vertices, self.hot, "id", "fan")

    def follow(self, frontier: DataFrame) -> DataFrame:
        """All edges that leave the rows ``(id, fan, ...)``, with the other columns of these; moves only the rows."""
        places = frontier.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("fan") - 1))).drop("fan")
        return places.withColumnRenamed("id", "src").hint("shuffle_hash").join(self.table, ["src", "part"])

    def kept_for(self, vertices: DataFrame, partitions: int) -> OutEdges:
        """Only the edges of these vertices (``id, fan``), laid out anew."""
        table = self.follow(vertices).select(self.table.columns).repartition(partitions, "src", "part")
        return OutEdges(cut_laid_out(table, partitions, "edges")[0], self.hot, partitions)


def _with_fan(rows: DataFrame, hot: DataFrame, key: str, out: str) -> DataFrame:
    named = F.broadcast(hot.select(F.col("id").alias(key), F.col("parts").alias(out)))
    return rows.join(named, key, "left").withColumn(out, F.coalesce(out, F.lit(1)))


def lay_out(edges: DataFrame, partitions: int | None = None) -> OutEdges:
    """Lay edges ``(src, dst, ...)`` out by source; further columns stay with them."""
    e, n = cut_counted(edges, "edges")
    partitions = partitions or partitions_for(e.sparkSession, n)
    share = max(1, -(-n // partitions))
    hot = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > share)
    hot = cut(hot.select("id", F.ceil(F.col("n") / share).cast("int").alias("parts")))
    e = _with_fan(_with_fan(e, hot, "src", "parts"), hot, "dst", "fan")
    e = e.withColumn("part", F.pmod(F.xxhash64("dst"), "parts").cast("int")).drop("parts")
    table, _ = cut_laid_out(e.repartition(partitions, "src", "part").sortWithinPartitions("src", "part"), partitions, "edges")
    return OutEdges(table, hot, partitions)


def transitive_closure(
    edges: DataFrame,
    sources: DataFrame | None = None,
    with_distance: bool = False,
    reverse: bool = False,
    max_rounds: int | None = None,
) -> DataFrame:
    """All pairs ``(src, dst)`` linked by a directed path of one or more edges.

    Semi-naive evaluation: each round extends only the pairs first found in
    the previous round by one edge, removes pairs already known, and stops
    when no new pair appears; it therefore ends on cyclic input too, where a
    vertex on a cycle yields ``(v, v)``. A pair is first found in the round
    equal to its shortest distance, so ``with_distance`` adds that distance
    as ``distance`` at no extra cost.

    Edges are laid out by source and known pairs by both ends, so that a round
    moves only the pairs it extends and those it finds.

    ``sources`` (a frame with an ``id`` column) limits the closure to paths
    starting at those vertices; ``reverse`` walks edges backwards, so that
    ``src`` is then the vertex and ``dst`` an ancestor.

    If only the pairs are asked for, rounds are needed for large blocks alone
    (see :mod:`lineagewave.operators.blocks`).
    """
    e = edges.select("src", "dst")
    if sources is None and max_rounds is None and not (with_distance or reverse):
        small, e = split_blocks(e)
        pairs = search_blocks(small, Blocks.pairs, "src ID, dst ID")
        return pairs if e is None else pairs.unionByName(_pairs_by_rounds(e))
    return _pairs_by_rounds(e, sources, with_distance, reverse, max_rounds)


def _pairs_by_rounds(
    e: DataFrame, sources: DataFrame | None = None, with_distance: bool = False, reverse: bool = False, max_rounds: int | None = None
) -> DataFrame:
    if reverse:
        e = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    out = lay_out(e)
    start = out.table.select("src", "dst", "fan")
    if sources is not None:
        start = start.join(sources.select(F.col("id").alias("src")).distinct(), "src", "left_semi")

    def found_now(pairs: DataFrame, k: int) -> tuple[DataFrame, int]:
        new, seen = cut_laid_out(pairs.withColumn("distance", F.lit(k)), out.partitions, "closure")
        return new, seen["rows"]

    delta, n = found_now(start.repartition(out.partitions, "src", "dst"), 1)
    found = [delta]
    k = 1
    while n:
        k += 1
        _check_rounds(k, max_rounds, "transitive closure")
        ends = delta.select(F.col("src").alias("start"), F.col("dst").alias("id"), "fan")
        step = out.follow(ends).groupBy(F.col("start").alias("src"), "dst").agg(F.first("fan").alias("fan"))
        delta, n = found_now(step.join(_union_all(found), ["src", "dst"], "left_anti"), k)
        if n:
            found.append(delta)
    cols = ["src", "dst"] + (["distance"] if with_distance else [])
    return _union_all(found).select(*cols)


def reachable_from(edges: DataFrame, roots: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Vertices reachable from ``roots`` (``id``) by one or more edges, with
    their shortest distance from the nearest root: ``(id, distance)``.

    A breadth-first frontier loop; each vertex is expanded once, and a round
    moves only the vertices it finds.
    """
    out = lay_out(edges.select("src", "dst"))
    frontier, found, k, n = out.with_fan(roots.select("id").distinct()), [], 0, 1
    while n:
        k += 1
        _check_rounds(k, max_rounds, "breadth-first search")
        step = out.follow(frontier).groupBy(F.col("dst").alias("id")).agg(F.first("fan").alias("fan"))
        if found:
            step = step.join(_union_all(found), "id", "left_anti")
        frontier, seen = cut_laid_out(step.withColumn("distance", F.lit(k)), out.partitions, "bfs")
        found.append(frontier)
        frontier, n = frontier.drop("distance"), seen["rows"]
    return _union_all(found).select("id", "distance")


#: Words of 64 bits in the sketch of a vertex's ancestors.
SKETCH_WORDS = 4
ABOVE = [f"above{i}" for i in range(SKETCH_WORDS)]
BEYOND = [f"beyond{i}" for i in range(SKETCH_WORDS)]


def _own_bits(id_col: str) -> list[Column]:
    """A vertex's bit in sketches, chosen by a hash of its id, as one word each."""
    place = F.pmod(F.xxhash64(F.lit("sketch"), id_col), F.lit(64 * SKETCH_WORDS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)))
    return [F.when(F.floor(place / 64) == i, bit).otherwise(F.lit(0).cast("bigint")) for i in range(SKETCH_WORDS)]


def _meet(a: list[Column], b: list[Column]) -> Column:
    """Whether two sketches share a bit."""
    return reduce(lambda x, y: x.bitwiseOR(y), [x.bitwiseAND(y) for x, y in zip(a, b)]) != 0


def _cols(names: list[str]) -> list[Column]:
    return [F.col(n) for n in names]


def peel_levels(
    edges: DataFrame, vertices: DataFrame | None = None, max_rounds: int | None = None, sketches: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Longest-path level of every vertex by peeling roots (Kahn layers).

    Level 0 holds the vertices without incoming edges. Each round sends a
    message along the edges that leave the last layer. A vertex that got as
    many as it has predecessors joins the next layer, one more than the
    greatest level among them. Between rounds only the vertices that still
    wait for a predecessor are kept, and the edges stay where they were laid
    out; once most of them are used, the others are laid out anew.

    Returns ``(levels, rest)``: ``levels`` is ``(id, level)`` for every
    vertex that could be peeled; ``rest`` holds the vertices that never
    become ready, which is empty exactly when the graph is acyclic (it holds
    every vertex on or downstream of a cycle).

    With ``sketches``, levels also have, as bitmaps of hashed ids, all
    ancestors of each vertex (``above*``) and all ancestors of its
    predecessors (``beyond*``), the vertices two or more edges away.
    """
    names = ABOVE + BEYOND if sketches else []
    out = lay_out(edges.select("src", "dst"))
    v = (vertices if vertices is not None else graph_vertices(out.table)).select("id").distinct()
    needs = out.table.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("need"))
    base = out.with_fan(v.join(needs, "id", "left").fillna(0, ["need"])).repartition(out.partitions, "id").sortWithinPartitions("id")
    base, seen = cut_laid_out(base, out.partitions, "peel", ready=F.count_if(F.col("need") == 0), edges=F.sum("need"))
    laid = left = seen["edges"] or 0
    none = {n: F.lit(0).cast("bigint") for n in names}
    messages, merged = [F.count(F.lit(1)).alias("got")], [F.sum("got").alias("got"), *[F.bit_or(n).alias(n) for n in names]]
    if sketches:
        messages += [F.bit_or(a.bitwiseOR(own)).alias(n) for a, own, n in zip(_cols(ABOVE), _own_bits("src"), ABOVE)]
        messages += [F.bit_or(a).alias(n) for a, n in zip(_cols(ABOVE), BEYOND)]
    done = F.col("got") == F.col("need")
    counts = {"ready": F.count_if(done), "used": F.sum(F.when(done, F.col("need")))}
    layer, waiting, layers, n, k = base.where("need = 0").select("id", "fan", *[c.alias(a) for a, c in none.items()]), None, [], seen["ready"], 0
    while n:
        layers.append(layer.select("id", F.lit(k).alias("level"), *names))
        k += 1
        _check_rounds(k, max_rounds, "level peeling")
        if out.partitions > 1 and 4 * left < laid:
            partitions, laid = partitions_for(base.sparkSession, left), left
            unfinished = base.join(_union_all(layers[:-1]), "id", "left_anti") if k > 1 else base
            base, _ = cut_laid_out(unfinished.repartition(partitions, "id"), partitions, "peel")
            out = out.kept_for(base.select("id", "fan"), partitions)
        reached = out.follow(layer.select("id", "fan", *names[:SKETCH_WORDS])).groupBy(F.col("dst").alias("id")).agg(*messages)
        if waiting is not None:
            reached = waiting.unionByName(reached).groupBy("id").agg(*merged)
        state, seen = cut_laid_out(reached.hint("shuffle_hash").join(base, "id"), out.partitions, "peel", **counts)
        n, left = seen["ready"], left - (seen["used"] or 0)
        layer = state.where(done).select("id", "fan", *names)
        waiting = state.where(~done).select("id", "got", *names)
    if not layers:
        return v.select("id", F.lit(0).alias("level"), *[c.alias(a) for a, c in none.items()]).limit(0), v
    levels = _union_all(layers)
    return levels, v.join(levels, "id", "left_anti")


def cyclic_core(edges: DataFrame) -> DataFrame:
    """Edges that remain after trimming vertices that can't lie on a cycle.

    Every round keeps only the edges whose source has an incoming edge and
    whose target has an outgoing edge among the edges kept so far. A vertex on
    a cycle always keeps both, so every cycle lies wholly inside the returned
    edges. Trimming only makes later work smaller, so it ends with the first
    round that removes less than a tenth of the edges.
    """
    e, n = cut_counted(edges.select("src", "dst"), "core")
    before = 2 * n
    while n and 10 * n < 9 * before:
        has_in = e.select(F.col("dst").alias("src")).distinct()
        has_out = e.select(F.col("src").alias("dst")).distinct()
        before = n
        e, n = cut_counted(e.join(has_in, "src", "left_semi").join(has_out, "dst", "left_semi").select("src", "dst"), "core")
    return e


def spread_least(links: DataFrame, labels: DataFrame, vertex_of=lambda label: label) -> DataFrame:
    """Give every vertex the least label found by walking ``links`` backwards from it.

    ``labels`` is ``(id, label)``, each label naming a vertex (``vertex_of``).
    Every round a vertex takes the least label among itself and the sources of
    its incoming links, then the label of the vertex that this label names, so
    labels travel in ever longer jumps. The number of partitions grows with the
    links, so that no task has to sort more of them in a larger graph.
    """
    spark, rows = links.sparkSession, links.count()
    labels = cut(labels)
    while True:
        arriving = (
            links.join(labels.select(F.col("id").alias("src"), F.col("label").alias("new")), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("new").alias("new"))
        )
        step = labels.join(arriving, "id", "left").select("id", F.col("label").alias("old"), F.least("label", "new").alias("label"))
        named = labels.select(F.col("id").alias("named"), F.col("label").alias("further"))
        jumped = step.join(named, vertex_of(F.col("label")) == F.col("named"), "left").select(
            "id", "old", F.least("label", "further").alias("label")
        )
        with enough_partitions(spark, rows):
            jumped, seen = store_observed(jumped, "labels", changed=F.count_if(F.col("label") != F.col("old")))
        labels = jumped.select("id", "label")
        if not int(seen["changed"]):
            return labels


def strong_components(edges: DataFrame) -> DataFrame:
    """Vertices in strong components of two or more vertices of a simple graph.

    Returns ``(id, component, size)`` where ``component`` is the smallest id
    of the component. Every vertex learns the least vertex that reaches it and
    the least one that it reaches. If both are the same, it shares a component
    with that vertex. Edges whose ends agree on both go into the next pass; no
    others can lie on a cycle among the rest. Vertices are ordered by a hash of
    their ids, so the rounds grow with the logarithm of a cycle's length. State
    is two rows per vertex, one for each direction.
    """
    e = cyclic_core(edges)
    found = []
    while not e.isEmpty():

        def end(name: str, back: bool):
            return F.struct(F.col(name).alias("id"), F.lit(back).alias("back"))

        forth = e.select(end("src", False).alias("src"), end("dst", False).alias("dst"))
        back = e.select(end("dst", True).alias("src"), end("src", True).alias("dst"))
        links = cut(forth.unionByName(back))
        own = F.struct(F.xxhash64("id.id").alias("order"), F.col("id").alias("vertex"))
        least = spread_least(links, graph_vertices(links).select("id", own.alias("label")), lambda label: label["vertex"])
        ends = least.groupBy("id.id").agg(
            *[F.max(F.when(F.col("id.back") == b, F.col("label.vertex.id"))).alias(n) for n, b in (("above", False), ("below", True))]
        )
        ends = cut(ends)
        found.append(ends.where("above = below").select("id", F.col("above").alias("root")))
        e = cut(_within(e, ends.where("above != below").select("id", F.struct("above", "below").alias("label"))))
    if not found:
        return graph_vertices(e).select("id", F.col("id").alias("component"), F.lit(1).cast("bigint").alias("size"))
    members = _union_all(found)
    groups = members.groupBy("root").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(groups, "root").select("id", "component", "size")


def _within(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Edges whose ends both have a label, and the same one."""
    s = labels.select(F.col("id").alias("src"), F.col("label").alias("a"))
    d = labels.select(F.col("id").alias("dst"), F.col("label").alias("b"))
    return edges.join(s, "src").join(d, "dst").where(F.col("a") == F.col("b")).select("src", "dst")


def cycle_nodes(edges: DataFrame) -> DataFrame:
    """Vertices of a simple graph that lie on a directed cycle: ``id``. Empty iff acyclic."""
    return strong_components(edges).select("id")


def cycle_cuts(edges: DataFrame) -> DataFrame:
    """Edges ``(src, dst)`` to leave out of a simple graph so that no cycle is left.

    Each of them has a way back from ``dst`` to ``src`` among the edges that stay,
    so none could stay as well. The same edges always give the same cuts.

    Every strong component loses the edges into one of its vertices, the root,
    which still reaches all others. The rest falls into smaller components,
    which go on in the next pass. Their roots are vertices that an edge from
    outside leads to, so that they stay in reach of the roots before. The vertex
    with the most edges into it is taken, which breaks the most cycles. There
    are as many passes as components lie within each other.
    """
    e, cuts, entries = cut(edges.select("src", "dst")), [], None
    while True:
        groups = cut(strong_components(e).select("id", F.col("component").alias("label")))
        if groups.isEmpty():
            return _union_all(cuts) if cuts else e.limit(0)
        if cuts:
            ends = e.join(groups.select(F.col("id").alias("dst"), F.col("label").alias("into")), "dst")
            ends = ends.join(groups.select(F.col("id").alias("src"), F.col("label").alias("out_of")), "src", "left")
            entries = ends.where(~F.col("into").eqNullSafe(F.col("out_of"))).select(F.col("dst").alias("id")).distinct()
        inside = cut(_within(e, groups))
        roots = inside.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n")).join(groups, "id")
        if entries is not None:
            roots = roots.join(entries, "id", "left_semi")
        roots = roots.groupBy("label").agg(F.min(F.struct(-F.col("n"), "id")).alias("root")).select(F.col("root.id").alias("dst"))
        roots = cut(roots)
        cuts.append(inside.join(roots, "dst", "left_semi").select("src", "dst"))
        e = cut(inside.join(roots, "dst", "left_anti").select("src", "dst"))


def require_acyclic(edges: DataFrame, rest: DataFrame, sample_size: int = 5) -> None:
    """Raise :class:`CyclicGraphError` when peeling left vertices behind."""
    if rest.isEmpty():
        return
    sample = [r["id"] for r in cycle_nodes(edges).orderBy("id").limit(sample_size).collect()]
    raise CyclicGraphError(sample)


def execution_levels(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Longest-path level of every vertex; raises on cyclic input.

    A root has level 0 in every block that it leads to, and counts once.
    """
    small, large = split_blocks(edges)
    levels, _ = store_observed(search_blocks(small, Blocks.levels, "id ID, level int"), "levels", rows=F.count(F.lit(1)))
    require_acyclic(edges, levels.where("level is null"))
    if large is not None:
        others, rest = peel_levels(large)
        require_acyclic(large, rest)
        levels = levels.unionByName(others)
    roots = levels.where("level = 0").select("id")
    if vertices is not None:
        roots = roots.unionByName(vertices.select("id").join(levels, "id", "left_anti"))
    return levels.where("level > 0").unionByName(roots.distinct().withColumn("level", F.lit(0)))


def vertex_heights(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Edges on the longest path starting at each vertex: ``(id, height)``."""
    rev = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return execution_levels(rev, vertices).withColumnRenamed("level", "height")


def ancestry(edges: DataFrame) -> DataFrame:
    """Levels of all vertices with sketches of their ancestors, as :func:`transitive_reduction` needs them."""
    levels, rest = peel_levels(edges, sketches=True)
    levels = cut(levels)
    require_acyclic(edges, rest)
    return levels


def _reduction_split(edges: DataFrame, order: DataFrame, max_rounds: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Split simple acyclic ``edges`` into ``(kept, redundant)``.

    An edge ``u -> v`` is redundant when ``u`` is also an ancestor of another
    predecessor of ``v``. Sketches of ancestors decide most other edges: if
    the bit of ``u`` is missing among the ancestors of all predecessors, the
    edge stays without a search.

    The rest is searched upwards from ``v``, once for all undecided edges into
    it. The search carries the bits of their sources and goes on only through
    vertices below one of them. A round keeps nothing but its frontier.
    """
    above = order.select(F.col("id").alias("src"), *ABOVE)
    ways = lay_out(edges.join(above, "src").select(F.col("dst").alias("src"), F.col("src").alias("dst"), *ABOVE))
    source, target = _own_bits("id"), ["target", "id"]
    wanted = [F.bit_or(bit).alias(n) for bit, n in zip(source, BEYOND)]
    possible, further = _meet(source, _cols(BEYOND)), _meet(_cols(ABOVE), _cols(BEYOND))
    once = [F.first(c).alias(c) for c in ["fan", "further", *BEYOND]]

    def step(rows: DataFrame) -> DataFrame:
        return ways.follow(rows).withColumnsRenamed({"src": "below", "dst": "id"})

    def undecided(rows: DataFrame) -> tuple[DataFrame, int]:
        left, seen = cut_laid_out(rows.select(target), ways.partitions, "reduce")
        return left, seen["rows"]

    into = step(ways.with_fan(order.where("level > 1").select("id", *BEYOND))).where(possible)
    left, n_left = undecided(into.withColumnRenamed("below", "target").repartition(ways.partitions, *target))
    frontier = ways.with_fan(left.groupBy("target").agg(*wanted).withColumn("id", F.col("target")))
    found, k, n, hits = [], 0, n_left, 0
    while n:
        k += 1
        _check_rounds(k, max_rounds, "reduction search")
        reached = step(frontier).withColumn("further", further).where(F.col("further") | possible).groupBy(target).agg(*once)
        reached = reached.join(left.withColumn("hit", F.lit(k > 1)), target, "left")
        reached, seen = cut_laid_out(reached, ways.partitions, "reduce", further=F.count_if("further"), hits=F.count_if("hit"))
        found.append(reached.where("hit").select(target))
        frontier, n, hits = reached.where("further").select(*target, "fan", *BEYOND), seen["further"], hits + seen["hits"]
        if n and 2 * hits > n_left:
            # Most are decided: look for the others only.
            left, n_left = undecided(left.join(_union_all(found), target, "left_anti"))
            frontier, seen = cut_laid_out(
                frontier.drop(*BEYOND).join(left.groupBy("target").agg(*wanted), "target"), ways.partitions, "reduce"
            )
            n, hits = seen["rows"], 0
    pairs = [F.col("id").alias("src"), F.col("target").alias("dst")]
    redundant = cut((_union_all(found) if found else left).select(pairs).distinct())
    return ways.table.select(F.col("dst").alias("src"), F.col("src").alias("dst")).join(redundant, ["src", "dst"], "left_anti"), redundant


def _split_implied(edges: DataFrame, order: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Split ``edges`` into ``(kept, redundant)``, block by block unless their :func:`ancestry` is known; raises if cyclic."""
    if order is not None:
        return _reduction_split(edges, order)
    small, large = split_blocks(edges)
    judged = search_blocks(small, Blocks.implied, "src ID, dst ID, implied boolean")
    judged, seen = store_observed(judged, "reduce", cyclic=F.count_if(F.col("implied").isNull()))
    if seen["cyclic"]:
        require_acyclic(edges, judged.where("implied is null"))
    parts = [judged.where(w).select("src", "dst") for w in ("not implied", "implied")]
    if large is None:
        return tuple(parts)
    return tuple(a.unionByName(b) for a, b in zip(parts, _reduction_split(large, ancestry(large))))


def transitive_reduction(edges: DataFrame, order: DataFrame | None = None) -> DataFrame:
    """Edges not implied by a path of two or more edges; raises if cyclic.

    For an acyclic graph the result is unique, keeps reachability and is
    minimal (Aho, Garey and Ullman, 1972). ``order`` is the graph's
    :func:`ancestry`, if that is known.
    """
    return _split_implied(edges, order)[0]


def redundant_edges(edges: DataFrame, order: DataFrame | None = None) -> DataFrame:
    """Edges that a longer path already implies; raises if cyclic."""
    return _split_implied(edges, order)[1]


def _with_reachable(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """``roots`` (``id``) and all vertices that they reach."""
    return cut(roots.unionByName(reachable_from(edges, roots).select("id")).distinct())


def repair_reduction(before: DataFrame, after: DataFrame, kept: DataFrame) -> DataFrame:
    """The transitive reduction of ``after``, given ``kept``, that of ``before``; raises if a change closes a cycle.

    Whether ``u -> v`` is implied can only change if a longer path from ``u`` to
    ``v`` came or went, and such a path runs through a changed edge. So only
    edges from ancestors of changed edges to descendants of changed edges are
    judged anew, within the vertices between them; the others keep their place.
    """
    ends = ["src", "dst"]
    old, new, kept = cut(before.select(ends)), cut(after.select(ends)), kept.select(ends)
    changed = cut(old.join(new, ends, "left_anti").unionByName(new.join(old, ends, "left_anti")))
    if changed.isEmpty():
        return kept
    both = cut(old.unionByName(new).distinct())
    back = [F.col("dst").alias("src"), F.col("src").alias("dst")]

    def inside(edges: DataFrame, src: DataFrame, dst: DataFrame) -> DataFrame:
        return edges.join(src.withColumnRenamed("id", "src"), "src", "left_semi").join(dst.withColumnRenamed("id", "dst"), "dst", "left_semi").select(ends)

    above = _with_reachable(both.select(back), changed.select(F.col("src").alias("id")).distinct())
    below = _with_reachable(both, changed.select(F.col("dst").alias("id")).distinct())
    judged = cut(inside(new, above, below))
    from_sources = _with_reachable(new, judged.select(F.col("src").alias("id")).distinct())
    to_targets = _with_reachable(new.select(back), judged.select(F.col("dst").alias("id")).distinct())
    between = from_sources.join(to_targets, "id", "left_semi")
    needed = transitive_reduction(inside(new, between, between)).join(judged, ends, "left_semi")
    return kept.join(judged, ends, "left_anti").join(new, ends, "left_semi").unionByName(needed)


def weak_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Connected components ignoring direction: ``(id, component)``.

    The component is the smallest id in it, spread along the edges in both
    directions.
    """
    both_ways = cut(
        edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    )
    v = vertices if vertices is not None else graph_vertices(edges)
    labels = spread_least(both_ways, v.select("id", F.col("id").alias("label")))
    return labels.withColumnRenamed("label", "component")


def descendant_counts(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Exact number of distinct descendants and ancestors of every vertex.

    Blocks share no vertices but roots, whose descendants in all of them add up.
    """
    small, large = split_blocks(edges)
    found = search_blocks(small, Blocks.counts, "id ID, descendants bigint, ancestors bigint")
    if large is not None:
        pairs = cut(_pairs_by_rounds(large)).where(F.col("src") != F.col("dst"))
        none = F.lit(0).cast("bigint")
        found = found.unionByName(pairs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("descendants")).withColumn("ancestors", none))
        found = found.unionByName(pairs.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("ancestors")).withColumn("descendants", none))
    counts = found.groupBy("id").agg(F.sum("descendants").alias("descendants"), F.sum("ancestors").alias("ancestors"))
    if vertices is None:
        return counts
    return vertices.select("id").join(counts, "id", "left").fillna(0, ["descendants", "ancestors"])
