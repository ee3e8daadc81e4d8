"""Approximate graph measures built on mergeable HyperLogLog sketches.

Spark's ``hll_sketch_agg`` / ``hll_union_agg`` keep a fixed-size sketch per
group and merge partially before every shuffle, so the memory per vertex
does not grow with the number of descendants the way an exact closure does.
For small sets the sketch holds exact hash coupons, so small counts come
out (almost always) exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagewave.operators.blocks import Blocks, search_blocks, split_blocks
from lineagewave.operators.graph import graph_vertices
from lineagewave.operators.reach import cycle_nodes, peel_levels
from lineagewave.session import cut, cut_observed

# log2 of the number of HLL buckets: 2^12 gives a relative standard error of
# about 1.6%, so 5% is three standard errors.
DESCENDANT_SKETCH_LG_K = 12

# Sketch size for distinct-upstream estimates per schema: 2^16 buckets, about
# 0.4% relative standard error, and exact coupon mode for small counts.
DISTINCT_SKETCH_LG_K = 16


def approx_descendant_counts(edges: DataFrame, lg_k: int = DESCENDANT_SKETCH_LG_K) -> DataFrame:
    """Estimated number of distinct descendants of every vertex: ``(id, estimate)``.

    Small blocks of the graph (see :mod:`lineagewave.operators.blocks`) are counted
    within their task, which stores no pairs and makes no error. Sketches are built
    for large blocks only. What a root reaches in several blocks adds up.
    """
    small, large = split_blocks(edges)
    counts = search_blocks(small, Blocks.counts, "id ID, descendants bigint, ancestors bigint")
    counts = counts.select("id", F.col("descendants").cast("double").alias("estimate"))
    if large is not None:
        counts = counts.unionByName(sketched_descendant_counts(large, lg_k))
    return counts.groupBy("id").agg(F.sum("estimate").alias("estimate"))


def sketched_descendant_counts(edges: DataFrame, lg_k: int = DESCENDANT_SKETCH_LG_K) -> DataFrame:
    """As :func:`approx_descendant_counts`, by sketches of the descendants of every vertex.

    Vertices are processed by height (longest path to a sink): a vertex of
    height ``h`` only has successors of smaller height, whose sketches are
    final. Its sketch is the union of its successors' sketches and of the
    sketch of its direct successors, so each such sketch is built once, and
    sinks get 0. Vertices on or upstream of a cycle have no height; their
    sketches are unions iterated to a fixed point, which is reached because
    unions only grow and an unchanged estimate means an unchanged sketch; a
    vertex on a cycle is in its own sketch, so one is taken off its estimate.
    """
    e = cut(edges.select("src", "dst"))
    rev = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    levels, rest = peel_levels(rev)
    heights = cut(levels.select("id", F.col("level").alias("height")))
    max_h = heights.agg(F.max("height")).first()[0]
    by_src = cut(e.join(heights.select(F.col("id").alias("src"), "height"), "src"))
    done: list[DataFrame] = []
    for h in range(1, (max_h or 0) + 1):
        eh = by_src.where(F.col("height") == h).select("src", "dst")
        done.append(cut(_union_step(eh, done, lg_k).select(F.col("src").alias("id"), "sk")))
    rest = cut(rest)
    v = graph_vertices(e).withColumn("self", F.lit(0.0))
    if not rest.isEmpty():
        done.append(_fixed_point(e, rest, done, lg_k))
        # A vertex on a cycle reaches itself, so its sketch counts it once.
        on_cycle = cycle_nodes(e).select("id", F.lit(1.0).alias("on"))
        v = v.join(on_cycle, "id", "left").select("id", F.coalesce("on", F.lit(0.0)).alias("self"))
    if not done:
        return v.select("id", F.lit(0.0).alias("estimate"))
    sketches = reduce(lambda a, b: a.unionByName(b), done)
    est = F.coalesce(F.hll_sketch_estimate("sk").cast("double"), F.lit(0.0)) - F.col("self")
    return v.join(sketches, "id", "left").select("id", F.greatest(est, F.lit(0.0)).alias("estimate"))


def _union_step(eh: DataFrame, known: list[DataFrame], lg_k: int) -> DataFrame:
    """Per source of ``eh``: union of the sketch of its targets and of their known sketches."""
    direct = eh.groupBy("src").agg(F.hll_sketch_agg("dst", lg_k).alias("sk"))
    parts = [direct]
    if known:
        sketches = reduce(lambda a, b: a.unionByName(b), known)
        parts.append(eh.join(sketches.select(F.col("id").alias("dst"), "sk"), "dst").select("src", "sk"))
    merged = reduce(lambda a, b: a.unionByName(b), parts)
    return merged.groupBy("src").agg(F.hll_union_agg("sk").alias("sk"))


def _fixed_point(e: DataFrame, rest: DataFrame, final: list[DataFrame], lg_k: int) -> DataFrame:
    """Sketches of the vertices in ``rest`` (on or upstream of a cycle)."""
    er = cut(e.join(rest.select(F.col("id").alias("src")), "src", "left_semi"))
    current = cut(_union_step(er, final, lg_k).select(F.col("src").alias("id"), "sk"))
    while True:
        step = _union_step(er, final + [current], lg_k).select(F.col("src").alias("id"), "sk")
        compared = step.join(
            current.select("id", F.hll_sketch_estimate("sk").alias("before")), "id", "left"
        ).withColumn("after", F.hll_sketch_estimate("sk"))
        nxt, seen = cut_observed(
            compared.select("id", "sk", "before", "after"),
            "sketch",
            changed=F.coalesce(F.sum((~F.col("after").eqNullSafe(F.col("before"))).cast("int")), F.lit(0)),
        )
        current = nxt.select("id", "sk")
        if not int(seen["changed"]):
            return current


def approx_distinct_by(df: DataFrame, key: str, value: str, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct ``value`` per ``key``: ``(key, estimate)``."""
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double").alias("estimate")
    )
