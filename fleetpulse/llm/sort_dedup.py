"""Exact duplicates by sorting whole contents.

Sampled splitters range-partition the normalised texts, each partition is
sorted externally so that equal texts become neighbours, and comparing
neighbours in full finds the groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm.text import row_keys, rows_with_keys
from fleetpulse.session import checkpoint_root

MAX_LARGE_GROUPS = 100_000
SPLITTER_CHARACTERS = 32    # of each sampled text; with its hash they place it, and whole texts never reach the driver


def _groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            normalise: Callable[[Column], Column] | None = None,
            keep: str = "smallest", least_piece: int = 500) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    checkpoint_root(docs.sparkSession)
    content = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       (normalise(content) if normalise else content).alias("content"))
    rows = rows.withColumn("hash", F.xxhash64("content"))

    piece_rows = max(least_piece, rows.count() // MAX_LARGE_GROUPS + 1)
    large = rows.groupBy("hash").count().where(F.col("count") > piece_rows) \
        .select("hash", F.ceil(F.col("count") / piece_rows).alias("pieces"))
    dealt = rows.join(F.broadcast(large), "hash", "left").select(
        "doc_id", "content", "hash", F.left("content", F.lit(SPLITTER_CHARACTERS)).alias("head"),
        F.col("pieces").isNotNull().alias("split"),
        F.coalesce(F.expr("pmod(xxhash64(doc_id), pieces)"), F.lit(0)).alias("piece"))

    order = F.desc_nulls_last("doc_id") if keep == "largest" else F.asc_nulls_last("doc_id")
    neighbours = Window.partitionBy("head", "hash", "piece", "content")
    whole = neighbours.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = dealt.repartitionByRange("head", "hash", "piece").select(
        "doc_id", "split", *row_keys(F.col("doc_id"), F.col("content")),
        F.row_number().over(neighbours.orderBy(order)).alias("place"),
        F.first("doc_id").over(whole).alias("keep_id"), F.count(F.lit(1)).over(whole).alias("group_size"),
        F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256")).checkpoint()

    best = F.max if keep == "largest" else F.min
    joined = found.where("split and place = 1").groupBy("text_sha256").agg(
        best("keep_id").alias("best_id"), F.sum("group_size").alias("all_rows"))
    merged = found.join(F.broadcast(joined), "text_sha256", "left") \
        .withColumn("keep_id", F.coalesce("best_id", "keep_id"))
    return merged.select(
        "doc_id", "keep_id", F.coalesce("all_rows", "group_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256", "key_a", "key_b")


def group_equal_texts(docs: DataFrame, **options) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of each group of equal normalised texts the row with the smallest (or
    ``keep="largest"``) id stays. Null texts count as empty. Null ids lose
    against any id; of rows that share the winning id one stays. An empty table
    gives an empty result; other columns are ignored.

    A text with very many copies would land in one task, so groups beyond a
    hundred-thousandth of all rows (``least_piece`` at least) are sorted in
    pieces, split by id, and the winners of the pieces are compared after.
    There can be at most ``MAX_LARGE_GROUPS`` of those, which bounds what is
    broadcast at any data size.
    """
    return _groups(docs, **options).drop("key_a", "key_b")


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows that stay when each text may occur once, with all their columns."""
    kept = _groups(docs, id_col, text_col, keep=keep).where("kept").select("key_a", "key_b")
    return rows_with_keys(docs, kept, id_col, text_col)
