"""SimHash near-duplicates, linked exactly with vantage-point trees.

A fingerprint has a bit set where more than half of the shingle hashes of a
text have it. Distinct fingerprints are split by a vantage-point tree built on
a bounded sample: each node compares distances to its vantage point with a
radius, and the triangle inequality tells which fingerprints can have a
neighbour on the other side. Those go to both sides, so every close pair meets
in at least one shard, where the same search goes on locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.text import let, lower_ascii, row_keys, rows_with_keys, triples, words
from fleetpulse.session import checkpoint_root

SHARD_SIZE = 20_000         # fingerprints that a shard should hold
MOST_SAMPLED = 1_000_000    # fingerprints sampled for the tree, 8 MB
LEAF_SIZE = 512             # within a shard, so few are compared directly


def shingle_hashes(text: Column) -> Column:
    """XXH64 (seed 42) of all 3-word shingles; of the whole sequence if it is shorter."""
    whole = lambda w: F.array(F.xxhash64(F.array_join(w, " ")))
    return let(words(lower_ascii(text)), lambda w: F.when(
        F.size(w) >= 3, triples(w, lambda a, b, c: F.xxhash64(F.concat_ws(" ", a, b, c)))
    ).when(F.size(w) > 0, whole(w)).otherwise(F.array().cast("array<bigint>")))


def majority_bits(hashes: np.ndarray, block: int = 1 << 16) -> int:
    """The signed 64-bit number whose bits are set in over half of ``hashes``."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), block):
        part = np.ascontiguousarray(hashes[at:at + block], dtype=np.int64).view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, key_a, key_b, simhash``; null and blank texts get zero."""
    def fingerprints(hashes: pd.Series) -> pd.Series:
        return pd.Series([majority_bits(h) for h in hashes], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), *row_keys(F.col(id_col), text),
                       F.pandas_udf(fingerprints, "bigint")(shingle_hashes(text)).alias("simhash"))


def distances(points: np.ndarray, to) -> np.ndarray:
    return np.bitwise_count(np.bitwise_xor(points, to))


def build_tree(sample: np.ndarray, leaves: int, rng: np.random.Generator) -> list[tuple]:
    """Nodes ``(vantage point, radius, inner child, outer child)``; a negative child is shard ``-child - 1``."""
    nodes: list[tuple] = []
    shards = 0

    def grow(points: np.ndarray, want: int) -> int:
        nonlocal shards
        if want > 1 and len(points) > 8:
            vantage = points[rng.integers(len(points))]
            d = distances(points, vantage)
            radius = int(np.median(d))
            if (d > radius).any():
                nodes.append(())
                here = len(nodes) - 1
                inner = grow(points[d <= radius], want // 2)
                outer = grow(points[d > radius], want - want // 2)
                nodes[here] = (vantage, radius, inner, outer)
                return here
        shards += 1
        return -shards

    root = grow(sample, leaves)
    return nodes if root == 0 else []


def route(points: np.ndarray, tree: list[tuple], reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shards with the positions of the points that belong there or within ``reach`` of its border."""
    stack = [(0 if tree else -1, np.arange(len(points)))]
    while stack:
        node, at = stack.pop()
        if node < 0:
            yield -node - 1, at
            continue
        vantage, radius, inner, outer = tree[node]
        d = distances(points[at], vantage)
        stack += [(child, part) for child, part in ((inner, at[d <= radius + reach]), (outer, at[d > radius])) if len(part)]


def link_locally(points: np.ndarray, reach: int, rng: np.random.Generator) -> np.ndarray:
    """For each of the distinct points the position of one it is linked with, directly or not, or its own.

    Points within ``reach`` bits of each other end up with the same position.
    """
    label = np.arange(len(points))

    def merge(rows: np.ndarray) -> None:
        found = np.unique(label[rows])
        if len(found) > 1:
            label[np.isin(label, found)] = found[0]

    stack = [np.arange(len(points))]
    while stack:
        at = stack.pop()
        if len(at) > LEAF_SIZE:
            d = distances(points[at], points[at[rng.integers(len(at))]])
            radius = int(np.median(d))
            inner, outer = at[d <= radius + reach], at[d > radius]
            if len(inner) < 0.95 * len(at):
                stack += [inner, outer]
                continue
        for start in range(0, len(at), 256):
            rows = at[start:start + 256]
            close = distances(points[rows][:, None], points[at[start:]][None, :]) <= reach
            for i in np.flatnonzero(close.sum(axis=1) > 1):
                merge(at[start:][close[i]])
    return label


def close_links(fingerprints: DataFrame, reach: int = 2, seed: int = 7) -> DataFrame:
    """Links ``a, b`` that join all distinct ``simhash`` values within ``reach`` bits, at most one per value and shard."""
    spark = fingerprints.sparkSession
    total = fingerprints.count()
    leaves = max(1, min(-(-total // SHARD_SIZE), MOST_SAMPLED // 16))
    sample = np.zeros(0, np.uint64)
    if leaves > 1:
        taken = fingerprints.orderBy(F.xxhash64("simhash")).limit(leaves * 16).toPandas()
        sample = taken["simhash"].to_numpy(np.int64).view(np.uint64)
    tree = spark.sparkContext.broadcast(build_tree(sample, leaves, np.random.default_rng(seed)))

    def to_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = frame["simhash"].to_numpy(np.int64)
            for shard, at in route(points.view(np.uint64), tree.value, reach):
                yield pd.DataFrame({"shard": shard, "simhash": points[at]})

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        points = frame["simhash"].to_numpy(np.int64)
        label = link_locally(points.view(np.uint64), reach, np.random.default_rng(seed))
        linked = np.flatnonzero(label != np.arange(len(points)))
        return pd.DataFrame({"a": points[linked], "b": points[label[linked]]})

    return fingerprints.select("simhash").mapInPandas(to_shards, "shard int, simhash bigint") \
        .groupBy("shard").applyInPandas(search, "a bigint, b bigint")


def _groups(docs: DataFrame, reach: int, id_col: str, text_col: str) -> DataFrame:
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprint(docs, id_col, text_col).checkpoint()
    distinct = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(close_links(distinct, reach))
    members = distinct.join(components, F.col("simhash") == F.col("node"), "left") \
        .select("simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = members.join(smallest, "component").select("simhash", "component_id", F.col("component").alias("group"))
    return marked.join(ids, "simhash").select("doc_id", "simhash", "component_id", "group", "key_a", "key_b")


def group_near_duplicates(docs: DataFrame, reach: int = 2, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, simhash, component_id``.

    Texts whose fingerprints differ in at most ``reach`` bits are linked;
    ``component_id`` is the smallest id that links lead to. Texts without words
    have fingerprint zero and are linked like others. Null ids count as larger
    than any other and take part in links. Repeated rows fall into one group. An empty table gives an empty result.
    """
    return _groups(docs, reach, id_col, text_col).drop("group", "key_a", "key_b")


def drop_near_duplicates(docs: DataFrame, reach: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay when one row of each group does, that with the smallest id, with all their columns."""
    groups = _groups(docs, reach, id_col, text_col)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key_a", "key_b")
    kept = groups.groupBy("group").agg(F.min(order).alias("kept")).select("kept.key_a", "kept.key_b")
    return rows_with_keys(docs, kept, id_col, text_col)
