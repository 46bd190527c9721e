"""Fingerprints equal a plain computation; components equal brute-force links over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from fleetpulse.llm import simhash
from fleetpulse.llm.components import connected_components
from tests.llm.rows import clashing, frame, invented, odd_rows

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    rows = odd_rows()
    for i in range(60):
        words = invented(i % 12, 200, 3000).split(" ")
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((100 + i, " ".join(words)))
    marks = [fingerprint(t) for _, t in rows]
    root = components(range(len(rows)), [(a, b) for a in range(len(rows)) for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= 2])
    smallest = {r: min((rows[k][0] for k in root if root[k] == r and rows[k][0] is not None), default=None) for r in set(root.values())}
    want = [(rows[k][0], marks[k], smallest[root[k]]) for k in root]
    got = [(r.doc_id, r.simhash % 2 ** 64, r.component_id) for r in simhash.group_near_duplicates(clashing(frame(spark, rows))).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert simhash.group_near_duplicates(frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("dense", [False, True])
def test_tree_finds_every_close_pair(spark, monkeypatch, dense):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 300)
    rng = np.random.default_rng(1)
    points = rng.integers(-2 ** 63, 2 ** 63, 3000)
    near = points[:1500] if not dense else np.repeat(points[:1], 1500)
    for _ in range(2 if not dense else 4):
        near = near ^ (np.int64(1) << rng.integers(0, 63, len(near)))
    points = np.unique(np.concatenate([points, near]))
    unsigned = points.view(np.uint64)
    linked = [(int(points[i]), int(points[j])) for i in range(len(points))
              for j in np.flatnonzero(np.bitwise_count(unsigned ^ unsigned[i]) <= 2) if j < i]
    want = components([int(p) for p in points], linked)
    table = spark.createDataFrame([(int(p),) for p in points], "simhash bigint").repartition(5)
    found = {r.node: r.component for r in connected_components(simhash.close_links(table)).collect()}
    groups = lambda d: {frozenset(k for k in d if d[k] == v) for v in set(d.values())}
    assert groups({n: found.get(n, n) for n in want}) == groups(want)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 700)] + [(9999, 650), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert all(got[i] == 0 for i in range(101)) and all(got[i] == 500 for i in [*range(500, 700), 9999])
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
