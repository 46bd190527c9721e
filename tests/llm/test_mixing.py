"""Copies follow a Poisson distribution whose mean brings each source to its share."""

from __future__ import annotations

import math
import struct
from collections import Counter

import xxhash

from fleetpulse.llm.mixing import mix_sources
from tests.llm.rows import clashing, frame, odd_rows


def test_shares_and_copy_counts(spark):
    rows = [(i, f"{i:08d}", "big" if i % 10 else "small") for i in range(20_000)]
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("absent", 9.0)], "source string, weight double")
    got = mix_sources(frame(spark, rows), weights).select("doc_id", "source", "copy_no").collect()
    share = Counter(r.source for r in got)
    assert abs(share["small"] / len(got) - 0.75) < 0.02 and abs(len(got) / len(rows) - 1) < 0.05
    copies = Counter(r.doc_id for r in got)
    assert sorted(r.copy_no for r in got if r.doc_id == 10) == list(range(1, copies[10] + 1))
    for source, mean in (("big", 0.25 / 0.9), ("small", 0.75 / 0.1)):
        ids = [r[0] for r in rows if r[2] == source]
        for k in range(int(mean) + 3):
            expected = math.exp(-mean) * mean ** k / math.factorial(k)
            found = sum(copies[i] == k for i in ids) / len(ids)
            assert abs(found - expected) < 5 * math.sqrt(expected / len(ids)) + 1e-3


def test_large_means_are_split_into_draws(spark):
    rows = [(i, "abcd", "rare" if i < 50 else "rest") for i in range(5_000)]
    weights = spark.createDataFrame([("rare", 1.0)], "source string, weight double")
    got = mix_sources(frame(spark, rows), weights)
    counts = [r["count"] for r in got.groupBy("doc_id").count().collect()]
    assert len(counts) == 50 and abs(sum(counts) / 50 - 100) < 6 and 5 < max(counts) - min(counts) < 80


def test_random_order_repeatable_and_odd_rows(spark):
    docs = clashing(frame(spark, [(*r, None if i % 5 == 0 else "s") for i, r in enumerate(odd_rows())]))
    a, b = mix_sources(docs), mix_sources(docs)
    assert a.columns[:len(docs.columns)] == docs.columns and a.columns[-1] == "copy_no_"
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert mix_sources(docs.limit(0)).count() == 0
    ids = [r.doc_id for r in mix_sources(frame(spark, [(i, "text", "s") for i in range(2000)])).collect()]
    assert abs(sum(x < y for x, y in zip(ids, ids[1:])) / len(ids) - 0.5) < 0.1


def test_single_draws_invert_the_distribution(spark):
    """Two equal sources at twice their size: every document is drawn with mean 2."""
    rows = [(i, f"text {i % 50:02d}", "ab"[i % 2]) for i in range(400)]
    got = Counter(r.doc_id for r in mix_sources(frame(spark, rows), scale=2.0, seed=3).collect())
    xxh = lambda data, seed: xxhash.xxh64(data, seed=seed).intdigest()
    sums = [sum(math.exp(-2) * 2 ** j / math.factorial(j) for j in range(k + 1)) for k in range(30)]
    for i, text, _ in rows:
        document = xxh(text.encode(), xxh(struct.pack("<q", i), 42))
        number = xxh(struct.pack("<Q", document), xxh(struct.pack("<i", 1 + 3 * 1_000_003), 42))
        assert got[i] == sum(p <= (number >> 11) * 2.0 ** -53 for p in sums)
