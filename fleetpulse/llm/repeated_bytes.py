"""Removing every passage of bytes that occurs twice anywhere in a corpus.

Sorting all suffixes of a large corpus would need many times its size, so texts
are first cut into stretches that can be compared in small shards. A window of
``length`` bytes is assigned to the smallest hash of the short grams within it.
That hash depends on the window's content only, so equal windows always meet
under the same hash. Stretches whose hash occurs once are done; where all
stretches of a hash are equal, all repeat. The others go to shards by hash, and
each shard builds a suffix array by two-stage sorting: only suffixes smaller
than their successor are sorted directly, a scan over the buckets of first
bytes puts the rest in place, and neighbours with a common prefix of
``length`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root

SEPARATOR = 0xFF            # never part of UTF-8
BLOCK = 1 << 18             # bytes of a text that are hashed at once
SHARD_BYTES = 1 << 20       # that a shard should sort
MOST_IN_SHARD = 4000        # stretches under one hash; beyond that their windows are counted one by one
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
TIED = -2 ** 63             # in place of a content hash: the stretch may repeat within itself


@lru_cache
def _powers(base: int, size: int = BLOCK * 2) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        x = np.full(size, factor, np.uint64)
        x[0] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


def _mix(h: np.ndarray) -> np.ndarray:
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hashes:
    """Polynomial hashes of any part of a block of bytes."""

    def __init__(self, block: np.ndarray, base: int):
        power, self.inverse = _powers(base)
        self.sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * power[:len(block)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _sliding(of, x: np.ndarray, width: int, fill: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours."""
    n = len(x) - width + 1
    blocks = np.concatenate([x, np.full(-len(x) % width, fill, x.dtype)]).reshape(-1, width)
    from_left = of.accumulate(blocks, axis=1).ravel()
    to_right = of.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return of(to_right[:n], from_left[width - 1:width - 1 + n])


def stretches(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchor, content, first, last`` per run of windows that share their smallest gram hash.

    ``first`` and ``last`` are the starts of its first and last window.
    """
    gram = max(1, length // 3)
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(0, len(data) - length + 1), BLOCK):
        block = data[at:at + BLOCK + length - 1]
        hashes = Hashes(block, BASES[0])
        start = np.arange(len(block) - gram + 1)
        grams = hashes.of(start, start + gram)
        least = _sliding(np.minimum, grams, length - gram + 1, 2 ** 64 - 1)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(first[1:], len(least)) - 1
        # grams that are the smallest of some window, counted per stretch to find ties
        padded = np.concatenate([np.zeros(length - gram, np.uint64), least, np.zeros(length - gram, np.uint64)])
        chosen = np.concatenate([[0], np.cumsum(grams == _sliding(np.maximum, padded, length - gram + 1, 0))])
        content = hashes.of(first, last + length).view(np.int64) ^ (last - first)
        maybe = np.flatnonzero(chosen[last + length - gram + 1] - chosen[first] > 1)
        for i in maybe:
            inside = grams[first[i]:last[i] + length - gram + 1]
            if np.count_nonzero(inside == least[first[i]]) > 1:
                content[i] = TIED
        yield least[first].view(np.int64), content, first + at, last + at


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` bytes, by two-stage sorting.

    ``text`` ends with a byte that is larger than any other.
    """
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    next_change = np.full(n, n - 1)
    next_change[:-1] = np.append(change, n - 2)[np.searchsorted(change, np.arange(n - 1))]
    following = np.append(text, SEPARATOR)[next_change + 1]
    smaller = text <= following                     # than the suffix that starts one byte later

    direct = np.flatnonzero(smaller)
    padded = np.append(text, np.full(depth, SEPARATOR, np.uint8))
    heads = np.lib.stride_tricks.sliding_window_view(padded, depth)
    direct = direct[np.argsort(heads[direct].view(f"S{depth}").ravel(), kind="stable")]
    bounds = np.searchsorted(text[direct], np.arange(257))

    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        arrived = np.concatenate(buckets[byte]) if buckets[byte] else np.zeros(0, np.int64)
        own = direct[bounds[byte]:bounds[byte + 1]]
        for wave in (arrived, own):
            while len(wave):
                order.append(wave)
                before = wave[wave > 0] - 1
                before = before[~smaller[before]]
                first = text[before]
                wave = before[first == byte]
                later, first = before[first != byte], first[first != byte]
                for other in np.unique(first):
                    buckets[other].append(later[first == other])
    return np.concatenate(order)


def repeated_windows(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each distinct piece, which of its windows occur at another place of any piece."""
    text = np.frombuffer(b"".join(p + b"\xff" for p in pieces), np.uint8)
    ends = np.cumsum([len(p) + 1 for p in pieces])
    starts = ends - [len(p) + 1 for p in pieces]
    is_window = np.zeros(len(text), bool)
    for start, end in zip(starts, ends):
        is_window[start:end - length] = True
    order = suffix_array(text, length)
    order = order[is_window[order]]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    repeated = np.zeros(len(text), bool)
    for at in range(0, len(order) - 1, 1 << 16):
        a, b = order[at:at + (1 << 16)], order[at + 1:at + 1 + (1 << 16)]
        same = (windows[a[:len(b)]] == windows[b]).all(axis=1)      # common prefix of all bytes
        repeated[a[:len(b)][same]] = repeated[b[same]] = True
    return [repeated[start:end - length] for start, end in zip(starts, ends)]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of true values."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def find_stretches(rows: DataFrame, length: int) -> DataFrame:
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at:at + 1000]
                found = [(np.full(len(x[0]), row), *x) for row, text in zip(part["row"], part["text"])
                         for x in stretches(text.encode("utf-8", "replace"), length)]
                if found:
                    yield pd.DataFrame(dict(zip(("row", "anchor", "content", "first", "last"), map(np.concatenate, zip(*found)))))

    return rows.select("row", "text").mapInPandas(find, "row bigint, anchor bigint, content bigint, first int, last int")


def cut_out(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` (row, anchor, first, last) with the bytes of each stretch."""
    lists = wanted.groupBy("row").agg(F.collect_set(F.struct("anchor", "first", "last")).alias("stretches"))
    joined = rows.select("row", F.col("text").cast("binary").alias("bytes")).join(lists, "row") \
        .select("row", "bytes", F.explode("stretches").alias("s"))
    return joined.select("row", "s.*", F.substring("bytes", F.col("s.first") + 1, F.col("s.last") - F.col("s.first") + length)
                         .alias("piece"))


def compare_in_shards(pieces: DataFrame, shards: int, length: int) -> DataFrame:
    """``row, first, last`` of the windows in ``pieces`` that repeat under their anchor."""
    def search(frame: pd.DataFrame) -> pd.DataFrame:
        seen = frame["piece"].value_counts()
        flags = dict(zip(seen.index, repeated_windows(list(seen.index), length)))
        out = []
        for row, first, piece in zip(frame["row"], frame["first"], frame["piece"]):
            start, end = runs(flags[piece] | (seen[piece] > 1))
            out += [(row, first + s, first + e) for s, e in zip(start, end)]
        return pd.DataFrame(out, columns=["row", "first", "last"])

    return pieces.withColumn("shard", F.pmod("anchor", F.lit(shards))).groupBy("shard") \
        .applyInPandas(search, "row bigint, first int, last int")


def count_windows(pieces: DataFrame, length: int) -> DataFrame:
    """The same result from 128-bit hashes of single windows, which can be counted without gathering them."""
    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, first, piece in zip(frame["row"], frame["first"], frame["piece"]):
                block = np.frombuffer(piece, np.uint8)
                start = np.arange(len(block) - length + 1)
                a, b = (Hashes(block, base).of(start, start + length).view(np.int64) for base in BASES)
                yield pd.DataFrame({"row": row, "first": first + start, "a": a, "b": b})

    windows = pieces.select("row", "first", "piece").mapInPandas(hashed, "row bigint, first int, a bigint, b bigint")
    repeated = windows.groupBy("a", "b").count().where("count > 1").select("a", "b")
    return windows.join(repeated, ["a", "b"], "left_semi").select("row", "first", F.col("first").alias("last"))


def remove_repeated_bytes(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                          most_in_shard: int = MOST_IN_SHARD) -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    A byte goes if it lies in a string of ``length`` bytes that also starts at
    another place, in the same text or another one, overlaps included; strings
    are judged on the input. ``kept`` is binary, since a cut may fall into a
    character. Null texts count as empty. Rows that repeat in the input are
    copies of each other, so all their full strings go. An
    empty table gives an empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("row"))
    found = find_stretches(rows, length)
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high")) \
        .where((F.col("n") > 1) | (F.col("low") == TIED))
    equal = (F.col("low") == F.col("high")) & (F.col("low") != TIED)
    shared = found.join(anchors, "anchor").select(
        "row", "anchor", "first", "last", equal.alias("equal"), (F.col("n") > most_in_shard).alias("many")).checkpoint()

    size = shared.where("not equal").groupBy("many").agg(F.sum(F.col("last") - F.col("first") + length).alias("bytes")).collect()
    size = {r["many"]: r["bytes"] for r in size}
    repeated = shared.where("equal").select("row", "first", "last")
    if False in size:
        pieces = cut_out(rows, shared.where("not equal and not many"), length)
        repeated = repeated.union(compare_in_shards(pieces, size[False] // SHARD_BYTES + 1, length))
    if True in size:
        repeated = repeated.union(count_windows(cut_out(rows, shared.where("not equal and many"), length), length))
    spans = repeated.groupBy("row").agg(F.collect_set(F.shiftleft(F.col("first").cast("long"), 32) + F.col("last")).alias("spans"))

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text, spans in zip(frame["text"], frame["spans"]):
                data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                if spans is not None:
                    np.add.at(edge, spans >> 32, 1)
                    np.add.at(edge, (spans & 0xFFFFFFFF) + length, -1)
                gone = np.cumsum(edge)[:-1] > 0
                out.append((len(data), int(gone.sum()), len(runs(gone)[0]), data[~gone].tobytes()))
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True).astype("Int64"),
                             pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)

    return rows.join(spans, "row", "left").select("doc_id", "text", "spans") \
        .mapInPandas(keep, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
