"""Hard negatives for contrastive training, found by threshold joins on partial scores.

An anchor's positives are the nearest vectors of its own label. A negative is
hard if it has another label and scores nearly as high as a positive. Both are
searched among all vectors whose score reaches a threshold, which starts high
and is lowered for the anchors that haven't found enough.

A high threshold is cheap. Within a block of vectors, each one is indexed only
up to the dimension from which on what is left of it is too short to reach the
threshold alone. Scores are summed over indexed dimensions, and pairs go on
only if the lengths of the left-out parts could lift them to the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.vectors import BLOCK_ROWS, QUERY_ROWS, best_first, compare_blocks, first_of_each, matrix
from fleetpulse.session import checkpoint_root

DIMENSIONS = 8                      # indexed or left out together
POSITIVE_SHARES = (0.5, 0.25, 0)    # of the highest possible score; then any score
NEGATIVE_SHARES = (0.95, 0.9)       # of the positive's score; then the lowest allowed one
PAIRS = 1 << 16                     # whose left-out parts are multiplied at once

ANY = 1e300                         # beyond every score

FOUND = "anchor_id bigint, place int, vec_id bigint, score bigint"


class PartialIndex:
    """Vectors of a block, by how many groups of dimensions have to be indexed for a threshold."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors ** 2).sum(0), kind="stable")      # long dimensions first
        self.x = vectors[:, self.order]
        self.starts = np.arange(0, self.x.shape[1] + DIMENSIONS, DIMENSIONS)
        self.left = self._left(self.x)

    def _left(self, x: np.ndarray) -> np.ndarray:
        """Length of each row from each start on."""
        squares = np.add.reduceat(x ** 2, self.starts[:-1], axis=1) if x.size else np.zeros((len(x), len(self.starts) - 1))
        tails = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.hstack([tails, np.zeros((len(x), 1))]))

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of a query and a vector with a score of the query's ``least`` or more."""
        q = queries[:, self.order]
        q_left = self._left(q)
        short = self.left * q_left[:, 0].max(initial=0) < least.min(initial=np.inf) - 0.5
        indexed = np.where(short.any(1), short.argmax(1), len(self.starts) - 1)
        rows = np.argsort(-indexed, kind="stable")      # the vectors listed under a dimension are the first ones
        indexed, x, left = indexed[rows], self.x[rows], self.left[rows]
        score = np.zeros((len(q), len(x)))
        for group, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            n = np.searchsorted(-indexed, -group)
            score[:, :n] += q[:, start:end] @ x[:n, start:end].T
        can_gain = q_left[:, indexed] * left[np.arange(len(x)), indexed]
        a, b = np.nonzero(score + can_gain >= least[:, None] - 0.5)
        score = score[a, b]
        for at in range(0, len(a), PAIRS):
            pair = slice(at, at + PAIRS)
            unseen = np.arange(x.shape[1]) >= self.starts[indexed[b[pair]]][:, None]
            if unseen.any():
                score[pair] += np.einsum("ij,ij->i", q[a[pair]], x[b[pair]] * unseen)
        enough = score >= least[a]
        return a[enough], rows[b[enough]], score[enough]


def _search(points: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` points within each of an anchor's score ranges, the arrays ``places, low, high``."""

    def matches(block: pd.DataFrame, some: pd.DataFrame) -> Iterator[pd.DataFrame]:
        width = max(map(len, [*block["vector"], *some["vector"]]), default=0)
        index = PartialIndex(matrix(block["vector"], width))
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        own_ids, own_labels = some["id"].to_numpy(), some["label"].to_numpy()
        low, high = matrix(some["low"], fill=np.inf), matrix(some["high"])
        places = matrix(some["places"]).astype(int)
        a, b, score = index.reaching(matrix(some["vector"], width), low.min(1, initial=np.inf))
        fits = ((own_labels[a] == labels[b]) == same_label) & (own_ids[a] != ids[b])
        a, b, score = best_first(a[fits], ids[b[fits]], score[fits])
        for place in range(low.shape[1]):
            within = (score >= low[a, place]) & (score <= high[a, place])
            kept = np.flatnonzero(within)[first_of_each(a[within], k)]
            yield pd.DataFrame({"anchor_id": own_ids[a[kept]], "place": places[a[kept], place], "vec_id": b[kept], "score": score[kept].astype("int64")})

    def compare(block: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        parts = [found for at in range(0, len(visitors) if len(block) else 0, QUERY_ROWS)
                 for found in matches(block, visitors.iloc[at:at + QUERY_ROWS])]
        return pd.concat(parts) if parts else pd.DataFrame({c: np.zeros(0, int) for c in ("anchor_id", "place", "vec_id", "score")})

    n_blocks = -(-points.count() // BLOCK_ROWS) or 1
    dealt = points.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    visits = anchors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint"))))
    found = compare_blocks(dealt, visits, anchors.count(), compare, FOUND)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _fill(points: DataFrame, anchors: DataFrame, ranges: DataFrame, k: int, same_label: bool,
          shares: tuple[float, ...]) -> DataFrame:
    """The first ``k`` points of every range, with thresholds that fall until it is full.

    ``ranges`` has ``id, place, floor, high, top``; thresholds are shares of
    ``top``, in the end ``floor``.
    """
    full_ranges = None
    for share in (*shares, None):
        low = F.col("floor") if share is None else F.greatest("floor", F.col("top") * share)
        asked = ranges.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", low.alias("low"), "high"))).alias("r"))
        asked = anchors.join(asked, "id").select("id", "label", "vector", F.col("r.place").alias("places"), "r.low", "r.high")
        found = _search(points, asked, k, same_label).checkpoint()
        if share is not None:
            full = found.where(F.col("rank") == k).select(F.col("anchor_id").alias("id"), "place")
            ranges = ranges.join(full, ["id", "place"], "left_anti").checkpoint()
            found = found.join(full.withColumnRenamed("id", "anchor_id"), ["anchor_id", "place"], "left_semi")
        full_ranges = found if full_ranges is None else full_ranges.unionByName(found)
        if share is not None and ranges.isEmpty():
            break
    return full_ranges


def mine_hard_negatives(points: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 5,
                        percent: int = 80, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``n_positives`` points of its label with the
    highest inner product; for each of them, its negatives are the first
    ``n_negatives`` points of other labels that score no higher than the
    positive and reach ``percent`` of its score. Ties go to the smaller id.
    Fewer are returned where there are no more, and no rows for an empty
    table or an anchor without positives or negatives.

    Vectors are arrays of whole numbers, ids whole numbers, and scores are
    exact below 2^53. Rows with a null id, label or vector take no part. A
    point with the anchor's own id is never its positive or negative. Repeated
    points each take a place; of anchors that share an id, the smallest vector
    and label count. Shorter vectors go on with zeros; other columns don't matter.
    """
    checkpoint_root(points.sparkSession)
    points, anchors = (df.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"),
                                 F.col(vector_col).alias("vector")).dropna() for df in (points, anchors))
    points = points.checkpoint()
    anchors = anchors.groupBy("id").agg(F.min(F.struct("vector", "label")).alias("a")).select("id", "a.*").checkpoint()
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    longest = points.agg(F.max(length(F.col("vector")))).first()[0] or 0.0
    everything = anchors.select("id", F.lit(0).alias("place"), F.lit(-ANY).alias("floor"), F.lit(ANY).alias("high"),
                                (length(F.col("vector")) * longest).alias("top"))
    positives = _fill(points, anchors, everything, n_positives, True, POSITIVE_SHARES).select(
        "anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    score = F.col("positive_score").cast("double")
    near = positives.where(score >= 0).select(F.col("anchor_id").alias("id"), "place", (score * percent / 100).alias("floor"),
                                              score.alias("high"), score.alias("top"))
    negatives = _fill(points, anchors, near, n_negatives, False, NEGATIVE_SHARES)
    return negatives.join(positives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
