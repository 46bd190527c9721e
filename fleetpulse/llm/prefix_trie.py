"""Prefix trie of conversations: which ones share their first turns, and what sharing saves.

A beginning of a conversation is named by the exclusive or of the hashes of
its turns, each hashed with its position, so names can be summed up in parts.
Conversations are grouped by whole blocks of turns first: one of each group
stands for all that are equal so far. Single turns are compared only within
blocks where conversations with the same beginning part.

A node belongs to its smallest conversation, and so do the nodes below it on
that conversation's path. Each conversation thus owns one chain of nodes, and
sums over a subtree are sums over the chains of its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.ranking import global_rank
from fleetpulse.session import checkpoint_root

BLOCK_TURNS = 4
SPAN = 4096             # rows of a conversation that one task goes through in order

NODE = ["depth", "key_a", "key_b"]


def _before(rows: DataFrame, by: str, order: str, values: list[str], total, plus) -> DataFrame:
    """``rows`` with ``<value>_before``: the ``total`` over earlier rows of the same ``by``, or 0.

    Spans of rows are totalled first, so no task has to pass a whole long conversation.
    """
    rows = rows.withColumn("span", F.floor(F.col(order) / SPAN))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(by, "span").agg(*(total(v).alias(v) for v in values)).select(
        by, "span", *(F.coalesce(total(v).over(earlier(by).orderBy("span")), F.lit(0)).alias(f"{v}_spans") for v in values))
    inside = lambda v: F.coalesce(total(v).over(earlier(by, "span").orderBy(order)), F.lit(0))
    return rows.join(spans, [by, "span"]) \
        .withColumns({f"{v}_before": plus(inside(v), F.col(f"{v}_spans")) for v in values}) \
        .drop("span", *(f"{v}_spans" for v in values))


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, block, turns`` with each block's digest and that of all blocks before it.

    Position 0 is the root, which every conversation has.
    """
    ranked = global_rank(turns, ["conv_id", "turn", "a", "b"], "n")
    starts = ranked.groupBy("conv_id").agg(F.min("n").alias("start"))
    depth = F.col("n") - F.col("start") + 1
    placed = ranked.join(starts, "conv_id").select(
        "conv_id", depth.alias("depth"), F.xxhash64(depth, "a").alias("a"), F.xxhash64(depth, "b").alias("b"), "chars")
    zero = F.lit(0).cast("bigint")
    roots = turns.select("conv_id").union(conversations).distinct().select(
        "conv_id", *(zero.alias(c) for c in ("depth", "a", "b", "chars")))
    blocks = placed.union(roots).groupBy("conv_id", F.floor(F.col("depth") / BLOCK_TURNS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "a", "b", "chars"))).alias("turns"),
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    return _before(blocks, "conv_id", "block", ["a", "b"], F.bit_xor, _xor) \
        .withColumns({"a": _xor(F.col("a"), F.col("a_before")), "b": _xor(F.col("b"), F.col("b_before"))})


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
               order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node where each conversation ends.

    Nodes have ``conv_id`` (the smallest member; with ``depth`` it names the
    node), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (characters of turns in the
    subtree, each as often as conversations beyond the first share it) and
    the node's digest ``key_a, key_b``. Ends have ``conv_id, depth, key_a, key_b``.

    Turns are equal if role and text are. They go by ``order_col``, null
    first, and where it ties by a hash of their content, so repeated rows
    are repeated turns. A null role or text counts as empty. Turns
    without a conversation take no part. ``conversations`` may name further
    ones (same id column), which have no turns. No conversations, no nodes.
    """
    checkpoint_root(turns.sparkSession)
    content = [F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col)]
    ids = (turns if conversations is None else conversations).select(F.col(conv_col).alias("conv_id")).dropna()
    slim = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"), F.col(order_col).alias("turn"), F.xxhash64(*content).alias("a"),
        F.xxhash64(F.lit(1), *content).alias("b"), F.length(content[1]).cast("bigint").alias("chars"))
    blocks = _blocks(slim, ids).checkpoint()

    # one conversation stands for all that are equal up to the end of a block
    group, siblings = ["block", "a", "b"], ["block", "a_before", "b_before"]
    equal = blocks.groupBy(*group, "a_before", "b_before").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    ways = equal.groupBy(*siblings).agg((F.count("*") > 1).alias("parting"))
    stands = equal.join(ways, siblings).join(blocks.select("conv_id", "block", "turns"), ["conv_id", "block"])
    upto = lambda end, part: F.aggregate(F.slice("turns", 1, end), F.col(f"{part}_before"), lambda key, t: _xor(key, t[part]))
    places = F.transform("turns", lambda t, i: F.struct(
        t["depth"].alias("depth"), upto(i + 1, "a").alias("key_a"), upto(i + 1, "b").alias("key_b"),
        upto(i, "a").alias("parent_a"), upto(i, "b").alias("parent_b"), t["chars"].alias("chars")))
    steps = stands.select(*group, "conv_id", "n", "parting", F.explode(places).alias("p")) \
        .select(*group, "conv_id", "n", "parting", "p.*").checkpoint()

    about = [*NODE, "parent_a", "parent_b", "chars"]
    parted = steps.where("parting").groupBy(*about).agg(F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = steps.where("NOT parting").select(*about, F.col("n").alias("n_convs"), "conv_id").union(parted)
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")) \
        .agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"]) \
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")).checkpoint()

    chains = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("bigint")).alias("leaves"))
    by_group = blocks.select("conv_id", *group).join(chains, "conv_id").groupBy(*group).agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    below = steps.select(*group, *NODE).join(by_group, group).groupBy(*NODE).agg(
        F.sum("saved").alias("chains_saved"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    found = _before(nodes, "conv_id", "depth", ["saved"], F.sum, lambda a, b: a + b) \
        .join(below, NODE).join(parents, ["depth", "parent_a", "parent_b"], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("chains_saved") - F.col("saved_before")).alias("saved_tokens"), "key_a", "key_b")
    ends = blocks.groupBy("conv_id").agg(
        F.max(F.struct("block", F.element_at("turns", -1)["depth"].alias("depth"), F.col("a").alias("key_a"), F.col("b").alias("key_b"))).alias("last")) \
        .select("conv_id", "last.depth", "last.key_a", "last.key_b")
    return found, ends


def ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations that end at a node, ascending and joined by commas.

    The ids of a node pass through one task in order but are never held together.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, sha256()
        for batch in batches:
            done = []
            rows = zip(*(batch[c].tolist() for c in (*NODE, "conv_id")))
            for key, members in groupby(rows, lambda row: row[:3]):
                text = ",".join(str(row[3]) for row in members).encode()
                if key == node:
                    digest.update(b"," + text)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, sha256(text)
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    return ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id") \
        .mapInPandas(digests, "depth bigint, key_a bigint, key_b bigint, ends_sha256 string")
