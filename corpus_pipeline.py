"""From raw documents to token files, in stages that each read what the one before wrote.

Documents in no known language go, one of each group of near duplicates
stays, documents that hold benchmark questions go, sources are brought to
their target weights, and the result is written as token ids. Every stage but
the last returns the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lineagewave.llm import decontaminate, language, mixture, simhash, token_store
from lineagewave.llm.jobs import END_OF_DOCUMENT, TOKENIZER, read
from lineagewave.session import new_output_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, judged by profiles of the labelled ones."""
    return language.drop_unidentified(docs, *language.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold questions of the table ``benchmark``."""
    return decontaminate.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that large sources weigh less."""
    return mixture.mix(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mixture as token ids, in its order, and return the documents as read back from the files."""
    path = new_output_dir(spark, "tokens")
    token_store.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_DOCUMENT, by_id=False)
    return token_store.read_tokens(spark, path)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token output", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each on the Parquet files of the one before."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = new_output_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
