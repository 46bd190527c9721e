"""Quality rules: a threshold table compiled into one projection over each text.

Every measure is a built-in expression on the row itself, so the job is a
single scan without a shuffle or user function.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text import SPACES, has_word, let, lower_ascii, triples, words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was on are as with be at by this from or an not have".split()
    + "der die das und in zu den ist von mit im auf für nicht ein eine als dem des sich".split()
    + "le la les de des et en un une du que qui dans est pour par sur au avec pas".split()
    + "el la los las de que y en un una por con para se del al su es lo como".split()
)


@dataclass(frozen=True)
class Rule:
    """``top / bottom`` has to lie within the bounds; a bottom of zero passes."""

    name: str
    top: str
    bottom: str
    least: float = float("-inf")
    most: float = float("inf")

    def passes(self) -> Column:
        ratio = F.try_divide(self.top, self.bottom)
        return F.coalesce(ratio.between(self.least, self.most), F.lit(True))


RULES = (
    Rule("word length", "word_chars", "n_words", least=2.0, most=16.0),
    Rule("symbols per word", "n_symbols", "n_words", most=0.1),
    Rule("exclamation marks per word", "n_exclaims", "n_words", most=0.2),
    Rule("stop words", "n_stop_words", "n_words", least=0.04),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=0.6),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(items: Column) -> Column:
    """How many words lie in a three-word window that the array holds twice or more.

    Windows are sorted by a 64-bit hash, equal neighbours give the repeated
    positions, and one pass over those adds up the words that they cover, so
    the cost stays near linear for long texts.
    """
    hashed = triples(items, lambda a, b, c: F.xxhash64(a, b, c))
    placed = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def neighbours(s: Column) -> Column:
        n = F.greatest(F.size(s) - 1, F.lit(0))
        return F.zip_with(F.slice(s, F.lit(1), n), F.slice(s, F.lit(2), n),
                          lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))

    starts = F.sort_array(F.flatten(F.filter(let(placed, neighbours), lambda x: x.isNotNull())))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct((i + 3).alias("end"),
                              (s["n"] + (i + 3 - F.greatest(i, s["end"]))).cast("long").alias("n")),
        lambda s: s["n"])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the counts that rules refer to; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    split = base.select(
        "doc_id", words(text).alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"), _count_of(text, "!").alias("n_exclaims"))
    return split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"), "n_exclaims",
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: lower_ascii(w).isin(STOP_WORDS))).cast("long")
        .alias("n_stop_words"))


def apply_rules(docs: DataFrame, rules=RULES, id_col: str = "doc_id", text_col: str = "text",
                min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """One row per input row: its counts, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeat
    themselves; the rule table judges the others. Null and blank texts have
    no words and fail; repeated rows are judged alike; an empty table gives an
    empty result; other input columns are ignored.
    """
    counts = measure(docs, id_col, text_col)
    base_failed = (F.col("n_words") < min_words) | \
        (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    verdict = reduce(lambda a, b: a & b, (r.passes() for r in rules), F.lit(True))
    failed = F.filter(F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in rules], F.lit(None)),
                      lambda x: x.isNotNull())
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & verdict).alias("kept"),
        failed.alias("failed_rules"))


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows whose text passes, with all their columns, still in one scan.

    The whole row travels as one column beside the text. The filter also reads
    a row number, which keeps it above the counts: moved below them, it would
    count anew for every rule.
    """
    text_col = options.pop("text_col", "text")
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc_id"),
                         docs[text_col].alias("text"))
    judged = apply_rules(packed, **options).select("doc_id", "kept", F.monotonically_increasing_id().alias("row"))
    return judged.where("kept AND row >= 0").select("doc_id.*")
