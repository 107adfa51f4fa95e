"""Prepares a document corpus for training a language model, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents that it keeps;
``docs`` is what the stage before kept, written to Parquet and read again. The
last stage stores the token ids and returns where each document lies.

    from corpus_pipeline import run
    run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialframe.llm import decontaminate, language, mixing, simhash, token_store
from trialframe.session import output_dir
from trialframe.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    return language.keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return simhash.keep_first_of_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontaminate.drop_leaking(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and samples documents until every source has its share of the words."""
    return mixing.mix(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Writes the documents' token ids and returns each one's place and checksum."""
    return token_store.store_and_check(docs)


STAGES = [
    ("identify_language", identify_language),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_benchmark_leaks", remove_benchmark_leaks),
    ("mix_sources", mix_sources),
    ("store_tokens", store_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, root, "documents")
    folder = output_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
