"""Jobs over the ``documents`` table, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagewave.llm import (
    centroids,
    decontaminate,
    importance,
    language,
    license_scan,
    line_quality as quality_rules,
    mixture,
    repeats,
    secret_scan,
    simhash,
    token_store,
    toxicity,
)
from lineagewave.session import new_output_dir
from lineagewave.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, by a checksum of its id; null without an id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents")).drop("row_key")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training mixture in which large sources weigh less than by their size."""
    return mixture.mix(read(spark, tables_dir, "documents"), copy_col="copy")


def token_positions(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids; report place, length and checksum of each as read back."""
    path = new_output_dir(spark, "tokens")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_store.write_tokens(read(spark, tables_dir, "documents"), path, tokenizer_file, END_OF_DOCUMENT)
    return token_store.token_checksums(token_store.read_tokens(spark, path))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three of four folds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    known = language.prototypes(docs.where(fold("doc_id", 4) != 2))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(True))
    return language.identify(docs, known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, with the question of each."""
    return decontaminate.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's text and whether it survives cleaning by lines."""
    return quality_rules.clean_lines(read(spark, tables_dir, "documents")).drop("row_key", "clean_text")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by rule, and the places of all findings."""
    docs = read(spark, tables_dir, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.learn_secrets(docs))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"size(filter(base, s -> s.kind = '{k}'))").cast("bigint").alias(f"n_{k}") for k in secret_scan.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw documents that resemble those labelled as good, as large a share as these have of the labels.

    Returns every document with its weight and whether it was drawn.
    """
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels")
    good = labels.where("quality = 1").select("doc_id").distinct()
    # Labels grow with the documents, so they are not broadcast.
    ratios = importance.log_ratios(docs.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left_semi"), docs)
    keep_share = labels.agg(F.avg("quality")).first()[0]
    return importance.resample(docs, ratios, 1.0 if keep_share is None else keep_share).drop("row_key")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a checksum of the rest."""
    found = repeats.repeated_passages(read(spark, tables_dir, "documents"))
    return repeats.remove_repeats(found).drop("text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four of five folds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs, labels)
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(True))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector of ``embeddings``, how far it lies from the centroid, and how tight the clusters are."""
    found, summary = centroids.cluster(read(spark, tables_dir, "embeddings"))
    total = summary.agg(F.try_sum("inertia").alias("inertia"))
    # One row for each centroid.
    about = summary.crossJoin(total).select(
        "cluster",
        summary["inertia"].alias("cluster_inertia"),
        total["inertia"],
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document: where the phrases stand, all labels and the best score."""
    found = license_scan.find_notices(read(spark, tables_dir, "documents"))
    phrases = F.array(*map(F.lit, license_scan.PHRASES))
    base = F.filter("found", lambda f: F.array_contains(phrases, f["label"]))

    def labels(items: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(items)["label"])), ",")

    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min(F.col("base")["start"]).alias("first_word"),
        F.array_max(F.col("base")["start"]).alias("last_word"),
        labels("base").alias("base_labels"),
        labels("found").alias("labels"),
        F.coalesce(F.array_max(F.col("found")["score"]), F.lit(0.0)).alias("score"),
    )
