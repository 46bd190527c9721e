"""Repeated passages of whole lines, found by winnowing over line hashes.

From every line on, a window takes lines until it holds ``window_words``
words. Where a line ends none of these, a window back from it does the same.
The smallest line hash of a window is its fingerprint, so any passage of that
many words that occurs twice is certain to share a fingerprint. Where
fingerprints repeat, the windows around them are compared in whole. Every line
of a repeated passage lies in a window inside it, so matching windows together
extend a match to both ends of the passage, whichever earlier occurrence has
them. All but the first occurrence goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm.text import SPACES, free_name, has_word, let
from fleetpulse.session import checkpoint_root


def line_windows(docs: DataFrame, window_words: int) -> DataFrame:
    """``doc_id, text_hash, start, end, fingerprint, content`` per full window.

    ``start`` and ``end`` are line numbers from 0. Lines without words are
    left out of hashes and comparisons. A window has at most ``window_words``
    lines, so its content stays small, and a line has at most two windows.
    """
    lines = docs.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line")) \
        .where(has_word(F.col("line")))
    n_words = F.size(F.split(F.btrim("line", F.lit(SPACES)), r"[ \t-\r]+"))
    counted = lines.select("doc_id", "text_hash", "line_no", F.xxhash64("line").alias("hash"),
                           n_words.alias("words"))
    # rows that repeat in the input are one document here
    placed = counted.repartition("doc_id", "text_hash").groupBy("doc_id", "text_hash", "line_no") \
        .agg(F.first("hash").alias("hash"), F.first("words").alias("words"))
    doc = Window.partitionBy("doc_id", "text_hash")
    upto = F.sum("words").over(doc.orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0))

    def run(window: Window, besides: Column) -> Column:
        return F.struct(
            F.min("line_no").over(window).alias("start"), F.max("line_no").over(window).alias("end"),
            F.min("hash").over(window).alias("fingerprint"),
            F.xxhash64(F.collect_list("hash").over(window)).alias("content"),
            (F.sum("words").over(window) - besides).alias("enough"))

    onwards = run(doc.orderBy("before").rangeBetween(0, window_words - 1), F.lit(0))
    # full without its last line, or else it is the window from its first line on
    back = run(doc.orderBy("upto").rangeBetween(1 - window_words, 0), F.col("words"))
    runs = placed.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("words")) \
        .select("doc_id", "text_hash", F.array(onwards, back).alias("runs"))
    return runs.select("doc_id", "text_hash", F.inline(F.filter("runs", lambda r: r["enough"] >= window_words))) \
        .drop("enough")


def remove_repeated_lines(docs: DataFrame, window_words: int = 50, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_lines, n_removed, text`` with later repeats taken out.

    A line goes if it lies in a run of lines, ``window_words`` words or more,
    that occurred before: in the same text or in one with a smaller id. Null
    texts count as empty; a null id comes first; rows with the same id and
    text count as one document; ties in id are ordered by a hash of the text.
    An empty table gives an empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    windows = line_windows(rows, window_words).checkpoint()

    place = F.struct("doc_id", "text_hash", "start")
    shared = windows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("fingerprint")
    candidates = windows.join(shared, "fingerprint", "left_semi")
    first = candidates.groupBy("fingerprint", "content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").drop("n")
    later = candidates.join(first, ["fingerprint", "content"]).where(place != F.col("first"))
    removed = later.groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash")) \
        .agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    lines = F.split("text", "\n")
    gone = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["end"]))))
    kept = let(F.struct(lines.alias("lines"), F.coalesce(gone, F.array().cast("array<int>")).alias("gone")),
               lambda d: F.struct(
                   F.size(d["lines"]).alias("n_lines"),
                   F.transform(F.array_except(F.sequence(F.lit(0), F.size(d["lines"]) - 1), d["gone"]),
                               lambda i: F.get(d["lines"], i)).alias("lines")))
    out = rows.join(removed, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), "left") \
        .select("doc_id", kept.alias("kept"))
    return out.select("doc_id", F.col("kept.n_lines").cast("long").alias("n_lines"),
                      (F.col("kept.n_lines") - F.size("kept.lines")).cast("long").alias("n_removed"),
                      F.array_join("kept.lines", "\n").alias("text"))
