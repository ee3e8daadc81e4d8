"""Mix sources to target weights by repeating documents a Poisson number of times.

A source's repetition rate is its target share of the mixture over its share
of the input. Each document turns a hash of itself into a uniform number and
looks up how often it occurs in the Poisson distribution with that mean: the
count depends on the document and the seed only, so a repeated task gives the
same copies. The copies are then shuffled across the whole mixture.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagewave.llm.texts import unused_name
from lineagewave.session import cut, map_arrow, new_output_dir

SEED = 17
#: Share of the mixture for a source of n documents: n to this power, scaled.
FLATTENING = 0.5


def flattened_weights(docs: DataFrame, source_col: str = "source", power: float = FLATTENING) -> DataFrame:
    """``(source, weight)`` that favour small sources: document counts to a power below one."""
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("source", F.pow("n", F.lit(power)).alias("weight"))


def poisson_steps(rate: float) -> list[float]:
    """Chances of at most 0, 1, 2, ... events, up to a count that practically never occurs.

    The number of entries up to a uniform number is that number's count.
    """
    steps, total, k = [], 0.0, 0
    while rate > 0:
        chance = math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        if k > rate and chance < 2.0**-60:
            break
        total += chance
        steps.append(min(total, 1.0))
        k += 1
    return steps


def repetition_rates(docs: DataFrame, weights: DataFrame, source_col: str = "source", total: int | None = None) -> DataFrame:
    """``(source, rate, steps)`` for sources that have a positive weight and documents.

    ``total`` is the mixture's expected number of documents, by default that
    of ``docs``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            steps = [poisson_steps(rate) for rate in part.column(1).to_pylist()]
            columns = [*part.columns, pa.array(steps, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["source", "rate", "steps"])

    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    wanted = weights.groupBy("source").agg(F.sum("weight").alias("weight")).where("weight > 0")
    both = cut(counts.join(wanted.withColumnRenamed("source", "s"), F.expr("source <=> s")).drop("s"))
    sums = both.agg(F.sum("weight").alias("weight"), F.sum("n").alias("n")).first()
    scale = (sums.n if total is None else total) / sums.weight if sums.n else 0.0
    kind = docs.schema[source_col].dataType.simpleString()
    rates = both.select("source", (F.lit(scale) * F.col("weight") / F.col("n")).alias("rate"))
    return map_arrow(rates, run, f"source {kind}, rate double, steps array<double>")


def mix(
    docs: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    total: int | None = None,
    seed: int = SEED,
    copy_col: str | None = None,
) -> DataFrame:
    """Repeat documents so that sources reach their weights, in an order shuffled globally.

    ``weights`` has ``(source, weight)``; without it, ``flattened_weights``
    apply. Sources without a positive weight leave the mixture. Rows without a
    source form a source of their own. Rows with equal id and text are
    repeated alike. An empty table stays empty. Returns the columns of
    ``docs`` and, if ``copy_col`` is given, the number of the copy, from 1.
    """
    weights = flattened_weights(docs, source_col) if weights is None else weights
    source, steps, copy, order = (unused_name(docs, f"mix_{n}") for n in ("source", "steps", "copy", "order"))
    # Read back from a file, the rates have a known size, by which Spark chooses the join.
    path = new_output_dir(docs.sparkSession, "repetition-rates")
    repetition_rates(docs, weights, source_col, total).write.parquet(path)
    rates = docs.sparkSession.read.parquet(path).select(F.col("source").alias(source), F.col("steps").alias(steps))
    drawn = docs.join(rates, docs[source_col].eqNullSafe(rates[source])).withColumn(
        order, F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]), 11)
    )
    count = F.size(F.filter(steps, lambda chance: chance <= F.col(order) / F.lit(2.0**53)))
    copies = drawn.withColumn(copy, count).where(F.col(copy) > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), copy)))
    mixed = copies.withColumn(order, F.xxhash64(order, copy)).repartition(F.col(order)).sortWithinPartitions(order)
    return mixed.select(*docs.columns, *([F.col(copy).alias(copy_col)] if copy_col else []))
