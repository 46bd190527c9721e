"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"          # ASCII white space, the only characters that end a word
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Inside a lambda the optimizer may paste a column's expression in place of
    its name and so evaluate it once per element; a lambda variable is safe.
    """
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def has_word(text: Column) -> Column:
    return F.translate(text, SPACES, "") != ""


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null or blank text has none."""
    return F.when(has_word(text), F.split(F.btrim(text, F.lit(SPACES)), r"[ \t-\r]+")) \
        .otherwise(F.array().cast("array<string>"))


def triples(items: Column, body: Callable[[Column, Column, Column], Column]) -> Column:
    """``body`` of every three neighbours of an array, in order."""
    n = F.greatest(F.size(items) - 2, F.lit(0))
    pairs = F.zip_with(F.slice(items, F.lit(1), n), F.slice(items, F.lit(2), n),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.zip_with(pairs, F.slice(items, F.lit(3), n), lambda p, c: body(p["a"], p["b"], c))


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't have yet, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def row_keys(row_id: Column, text: Column) -> list[Column]:
    """128 bits that identify a row by its id and text, null or not."""
    return [F.xxhash64(row_id, text).alias("key_a"), F.xxhash64(F.lit(1), row_id, text).alias("key_b")]


def rows_with_keys(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One whole row of ``docs`` for each ``key_a, key_b`` in ``chosen``."""
    a, b = free_name(docs, "key_a"), free_name(docs, "key_b")
    key_a, key_b = row_keys(docs[id_col], F.coalesce(docs[text_col], F.lit("")))
    keyed = docs.withColumns({a: key_a, b: key_b})
    found = keyed.join(chosen, (keyed[a] == chosen["key_a"]) & (keyed[b] == chosen["key_b"]), "left_semi")
    return found.dropDuplicates([a, b]).drop(a, b)
