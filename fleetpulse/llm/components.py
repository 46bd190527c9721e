"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of a link, with the component's smallest node.

    Each round links a node's larger neighbours to its smallest one, then
    its smaller neighbours likewise, until every component is a star around
    its smallest node; that takes a logarithmic number of rounds. Minima are
    aggregated before they are shuffled and links are joined to one row per
    node, so a node with very many links can be split between tasks. Each
    round is written to the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")) \
        .where("a > b").distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .where("a > b").distinct()

        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e")) \
            .select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).where("a > b").distinct().checkpoint()

        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())
