"""Small document tables that the tests make up, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def frame(spark, rows):
    """``rows``: (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1])) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def clashing(df):
    """The same table with extra columns that are named like the operators' own."""
    from pyspark.sql import functions as F
    names = ("content hash keep_id count piece plan copy_no simhash component_id start end line_no words "
             "fingerprint text_hash n source_ rate kept ids word place").split()
    return df.select("*", *[F.lit(1).alias(n) for n in names if n not in df.columns])


def invented(seed: int, n: int, vocabulary: int = 40) -> str:
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    pool = ["".join(random.Random(i).choices(letters, k=2 + i % 6)) for i in range(vocabulary)]
    return " ".join(rng.choices(pool, k=n))


def odd_rows():
    base = invented(1, 300, 5000)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "One"), (5, "two words"), (None, "no id at all"), (6, "x" * 50_000),
        (7, base), (8, base), (8, base), (9, base + " more"), (10, base.upper()), (11, "a\nb\n\na\nb\r\n"),
        (12, "tab\tand\x0bother\x0cspace kept"), (13, invented(2, 20_000)), (14, "é" * 300), (15, "😀 a😀b \x00 c"),
        (None, None), (16, "the of and " * 40), (17, "### $$$ | | |"),
    ]
