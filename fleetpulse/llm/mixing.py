"""Mixing sources to target weights by Poisson replication.

A source whose texts should make up a share ``w`` of the mix is repeated at
the rate ``w * total / size of the source``. Each document draws its number of
copies from a Poisson distribution with that mean, by inverting the
distribution at a uniform number hashed from the document itself, so the
result is the same on every run and needs no coordination between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text import free_name, let

MOST_BROADCAST_SOURCES = 50_000
MEAN_PER_DRAW = 16.0        # larger means are the sum of several draws, which is Poisson again
TERMS = 96                  # beyond this many copies the rest of such a draw is under 2^-53


def source_rates(docs: DataFrame, source_col: str, text_col: str,
                 weights: DataFrame | None, flatten: float) -> DataFrame:
    """``source, rate``: how often each document of a source should occur on average.

    ``weights`` has the columns source and weight, in any unit; sources that it
    doesn't name get none. Without it a source's weight is its size to the
    power ``flatten``: 1 keeps the sources' shares, 0 makes them equal.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.length(F.coalesce(F.col(text_col), F.lit("")))).cast("double").alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(float(flatten))))
    else:
        given = weights.select(F.col("source").alias("wanted"), F.col("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("wanted")), "left").drop("wanted")
    totals = weighed.agg(F.sum("size").alias("total"), F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("weights"))
    share = F.try_divide(F.coalesce("weight", F.lit(0.0)), F.col("weights"))
    rate = F.when(F.col("size") > 0, share * F.col("total") / F.col("size"))
    return weighed.crossJoin(F.broadcast(totals)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _uniform(seed: Column, *of: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(seed, *of), 11) * F.lit(2.0 ** -53)


def _distribution(mean: Column) -> Column:
    """P(X <= k) of a Poisson distribution for k = 0, 1, ... as an array."""
    step = F.aggregate(
        F.sequence(F.lit(1), F.lit(TERMS)),
        F.struct(F.array(F.exp(-mean)).alias("sums"), F.exp(-mean).alias("term")),
        lambda s, k: F.struct(
            F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["term"] * mean / k)).alias("sums"),
            (s["term"] * mean / k).alias("term")))
    return step["sums"]


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, flatten: float = 0.7,
                scale: float = 1.0, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", copy_col: str = "copy_no") -> DataFrame:
    """The mix in random order: all input columns and ``copy_no`` from 1 (renamed if taken).

    Its expected size is ``scale`` times that of the input, in characters. A
    null source is a source of its own, a null text counts as empty; sources of empty texts only have no
    size and drop out; repeated rows get the same number of copies; an empty
    table gives an empty mix.
    """
    rates = source_rates(docs, source_col, text_col, weights, flatten)
    draws = F.ceil(F.greatest(F.col("rate") / MEAN_PER_DRAW, F.lit(1.0))).cast("int")
    plan = rates.select("source", (F.col("rate") * scale).alias("rate")).where("rate > 0") \
        .select("source", draws.alias("draws"), _distribution(F.col("rate") / draws).alias("sums"))
    # the broadcast holds one small row per source; beyond the bound the planner joins by shuffle
    if plan.count() <= MOST_BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    plan = plan.select(F.struct("source", "draws", "sums").alias(name := free_name(docs, "plan")))

    drawn = let(F.xxhash64(docs[id_col], docs[text_col]), lambda document: F.aggregate(
        F.sequence(F.lit(1), F.col(f"{name}.draws")), F.lit(0),
        lambda n, i: n + let(_uniform(i + seed * 1_000_003, document),
                             lambda u: F.size(F.filter(F.col(f"{name}.sums"), lambda p: p <= u)))))
    copy_col = free_name(docs, copy_col)
    copies = docs.join(plan, docs[source_col].eqNullSafe(F.col(f"{name}.source"))) \
        .withColumn(copy_col, drawn).drop(name).where(F.col(copy_col) > 0) \
        .withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col(copy_col))))
    place = F.xxhash64(F.lit(seed), copies[id_col], copies[text_col], copies[copy_col])
    return copies.repartition(place).sortWithinPartitions(place)
