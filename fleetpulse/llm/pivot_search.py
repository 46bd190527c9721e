"""Exact search for the vectors of highest inner product, over a pivot-distance index.

Every vector belongs to its nearest pivot and, by its distance from it, to one
of that pivot's rings. For a query at distance d from the pivot, no vector of
a ring that reaches from ``near`` to ``far`` is closer than the gap between d
and the ring, and

    2 * score = |query|^2 + |vector|^2 - distance^2

turns that into the highest score the ring can hold. A query first visits its
most promising ring. The worst of the scores it needs then rules out every
ring that can't hold a better one, and it visits those that are left.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.vectors import BLOCK_ROWS, QUERY_ROWS, best_first, compare_blocks, first_of_each, matrix
from fleetpulse.session import checkpoint_root

MOST_PIVOTS = 64
MOST_RINGS = 64         # of a pivot; a ring of many vectors is cut into blocks
SAMPLED = 1024          # vectors that the pivots are picked from

FOUND = "query_id bigint, vec_id bigint, score bigint"


def _pick_pivots(points: DataFrame, n: int) -> np.ndarray:
    """Vectors of a bounded sample, each far from those picked before."""
    sample = points.orderBy(F.xxhash64("id", "vector"), "id").limit(SAMPLED).collect()
    x = matrix(np.array(r["vector"], float) for r in sample)
    chosen, gap = [0], ((x - x[0]) ** 2).sum(1)
    while len(chosen) < n and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((x - x[chosen[-1]]) ** 2).sum(1))
    return x[chosen]


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(x.shape[1], pivots.shape[1])
    x, pivots = matrix(x, width), matrix(pivots, width)
    return np.sqrt(np.maximum(0, (x ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * x @ pivots.T))


class Rings:
    """Bounds of all rings, at most ``MOST_PIVOTS * MOST_RINGS`` of them."""

    def __init__(self, pivots: np.ndarray, rows: list):
        self.pivots = pivots
        self.cell = np.array([r["cell"] for r in rows])
        self.near, self.far, self.longest = (np.array([r[c] for r in rows], float) for c in ("near", "far", "longest"))

    def highest_scores(self, queries: np.ndarray) -> np.ndarray:
        """The score that no vector of a ring exceeds, per query and ring."""
        at = _distances(queries, self.pivots)[:, self.cell]
        gap = np.maximum(0, np.maximum(self.near - at, at - self.far))
        return ((queries ** 2).sum(1)[:, None] + self.longest - gap ** 2) / 2 + 0.5     # room for rounding

    def first(self, queries: pd.Series) -> pd.Series:
        """The ring that each query visits first."""
        return pd.Series(self.highest_scores(matrix(queries)).argmax(1))

    def rest(self, queries: pd.Series, least: pd.Series, visited: pd.Series) -> pd.Series:
        """All other rings that can hold a score of ``least`` or more; null stands for any score."""
        wanted = self.highest_scores(matrix(queries)) >= least.fillna(-np.inf).to_numpy()[:, None]
        wanted[np.arange(len(visited)), visited] = False
        return pd.Series([np.flatnonzero(w) for w in wanted], dtype=object)


def _index(points: DataFrame, n: int) -> tuple[DataFrame, Rings, list[int]]:
    """Points with the ``block`` they lie in, the rings' bounds, and the number of blocks of each ring."""
    n_pivots = min(MOST_PIVOTS, ceil(sqrt(n / BLOCK_ROWS)))
    n_rings = min(MOST_RINGS, ceil(n / BLOCK_ROWS / n_pivots))
    pivots = _pick_pivots(points, n_pivots)

    def place(vectors: pd.Series) -> pd.DataFrame:
        x = matrix(vectors)
        gaps = _distances(x, pivots)
        return pd.DataFrame({"cell": gaps.argmin(1), "distance": gaps.min(1), "norm": (x ** 2).sum(1)})

    placed = points.withColumn("at", F.pandas_udf(place, "cell int, distance double, norm double")("vector")) \
        .select("id", "vector", "at.*").checkpoint()
    shares = [i / n_rings for i in range(1, n_rings)]
    borders = placed.groupBy("cell").agg(F.percentile_approx("distance", shares or [0.5]).alias("borders"))
    ring = F.size(F.filter("borders", lambda b: b < F.col("distance"))) if shares else F.lit(0)
    ringed = placed.join(F.broadcast(borders), "cell").withColumn("ring", ring)
    rows = ringed.groupBy("cell", "ring").agg(
        F.count("*").alias("n"), F.min("distance").alias("near"), F.max("distance").alias("far"),
        F.max("norm").alias("longest")).orderBy("cell", "ring").collect()
    blocks = [ceil(r["n"] / BLOCK_ROWS) for r in rows]
    numbers = points.sparkSession.createDataFrame(
        [(r["cell"], r["ring"], i, b) for i, (r, b) in enumerate(zip(rows, blocks))],
        "cell int, ring int, ring_no int, blocks int")
    block = F.struct("ring_no", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("slice"))
    return ringed.join(F.broadcast(numbers), ["cell", "ring"]).select("id", "vector", block.alias("block")), Rings(pivots, rows), blocks


def highest_products(points: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` points of highest inner product with each query.

    Vectors are arrays of whole numbers, and scores are exact as long as they
    stay below 2^53. Ties go to the smaller id; ids are whole numbers. A point
    with the query's own id isn't a candidate. A query has fewer rows if there
    are fewer points, none without any. Repeated points each take a rank; of
    queries that share an id the smallest vector counts. Shorter vectors go on
    with zeros. Rows with a null id or vector take no part, and other columns
    don't matter.
    """
    checkpoint_root(points.sparkSession)
    points, queries = (df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).dropna()
                       for df in (points, queries))
    points = points.checkpoint()
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    n, n_queries = points.count(), queries.count()
    if not n or not n_queries:
        return points.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    indexed, rings, blocks = _index(points, n)

    def best(block: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        ids, out = block["id"].to_numpy(), []
        width = max(map(len, [*block["vector"], *visitors["vector"]]), default=0)
        x = matrix(block["vector"], width)
        for at in range(0, len(visitors) if len(ids) else 0, QUERY_ROWS):
            some = visitors.iloc[at:at + QUERY_ROWS]
            own = some["id"].to_numpy()
            scores = matrix(some["vector"], width) @ x.T
            scores[own[:, None] == ids] = -np.inf
            worst = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            worst = np.maximum(worst, some["least"].fillna(-np.finfo(float).max))
            row, column = np.nonzero(scores >= worst.to_numpy()[:, None])
            row, column, score = best_first(row, column, scores[row, column])
            kept = first_of_each(row, k)
            out.append(pd.DataFrame({"query_id": own[row[kept]], "vec_id": ids[column[kept]], "score": score[kept].astype("int64")}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    def visit(waiting: DataFrame, ring_list) -> DataFrame:
        cut = F.element_at(F.array(*map(F.lit, blocks)), F.col("ring_no") + 1)
        visits = waiting.withColumn("ring_no", F.explode(ring_list)) \
            .withColumn("slice", F.explode(F.sequence(F.lit(0), cut - 1))) \
            .select("id", "vector", "least", F.struct("ring_no", "slice").alias("block"))
        return compare_blocks(indexed, visits, n_queries, best, FOUND)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    queries = queries.withColumn("home", F.pandas_udf(rings.first, "int")("vector")).checkpoint()
    first = visit(queries.withColumn("least", F.lit(None).cast("double")), F.array("home"))
    first = ranked(first).drop("rank").checkpoint()
    worst = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score")).cast("double").alias("least"))
    rest = visit(queries.join(worst, "id", "left"), F.pandas_udf(rings.rest, "array<int>")("vector", "least", "home"))
    return ranked(first.union(rest)).select("query_id", "rank", "vec_id", "score")
