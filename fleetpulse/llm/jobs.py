"""One function per corpus job: ``(spark, tables_dir)`` to a DataFrame over the whole documents table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (bpe, class_lm, line_dedup, mixing, pivot_search, quality, repeated_bytes, simhash,
                            sort_dedup, token_counts, vectors)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents replicated so that large sources weigh less, in random order."""
    return mixing.mix_sources(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.group_near_duplicates(documents(spark, tables_dir), reach=2)
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of whole lines that occurred before."""
    return line_dedup.remove_repeated_lines(documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.apply_rules(documents(spark, tables_dir))


def equal_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text; the newest one of each, by id, stays."""
    return sort_dedup.group_equal_texts(documents(spark, tables_dir), keep="largest")


def word_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Size and digests of every text's token ids and of the text decoded from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.coding_digests(docs.select("doc_id", "text"), tokenizer).select("doc_id", "coding.*")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return word_tokens(documents(spark, tables_dir))


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of vocabulary pieces in every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(documents(spark, tables_dir), vocabulary)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model that one seventh of them, by id, isn't part of."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return class_lm.score_texts(documents(spark, tables_dir), held_out)


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur twice in the corpus."""
    found = repeated_bytes.remove_repeated_bytes(documents(spark, tables_dir), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors of highest inner product with every fiftieth one, by id."""
    points = vectors.whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return pivot_search.highest_products(points, points.where("vec_id % 50 = 0"))
