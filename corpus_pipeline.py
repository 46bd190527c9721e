"""From raw documents to a tokenized training mix, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what the next one
works on, so a scheduler can run and store them one by one; ``run`` chains
them and keeps each result as Parquet, so that none is computed twice. All but
the last return whole documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import jobs, mixing, quality, simhash, sort_dedup
from fleetpulse.session import work_dir


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return sort_dedup.drop_equal_texts(docs, keep="largest")


def distant_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, reach=2)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    return mixing.mix_sources(docs).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of the mix."""
    return jobs.word_tokens(docs)


STAGES = [
    ("quality rules", good_texts),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distant_texts),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, folder = jobs.documents(spark, tables_dir), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
