"""Both vector searches return what comparing every pair returns."""

from __future__ import annotations

import numpy as np
import pytest

from fleetpulse.llm import hard_negatives, pivot_search, vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, id int, block string, vector int"


def table(spark, rows):
    """Extra columns have the names that the searches use themselves."""
    return spark.createDataFrame([(i, v, label, 1, "x", 2) for i, v, label in rows], SCHEMA)


def invented(n, dimensions=12, labels=4, seed=0):
    """Made-up vectors in loose groups, a third of them copies of one, and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(labels * 2, dimensions))
    x = centres[rng.integers(0, len(centres), n)] + rng.normal(size=(n, dimensions))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[:n // 3] = x[0]
    rows = [(int(i), [float(c) for c in v], int(label)) for i, v, label in zip(rng.permutation(n) * 2, x, rng.integers(0, labels, n))]
    nan, inf = float("nan"), float("inf")
    return rows + [(7, None, 1), (9, [0.5, None], 1), (11, [nan, 1.0], 0), (13, [inf], 2), (15, [], 1), (17, [1.0, 0.5], 1),
                   (19, [0.0] * dimensions, 99), (21, [0.7] * dimensions, None), (None, [1.0], 1), rows[1], rows[1], (20, rows[2][1], 98)]


def usable(rows):
    return [(i, [int(np.floor(256 * float(np.float32(c)))) for c in v], label) for i, v, label in rows
            if i is not None and v is not None and all(c is not None and np.isfinite(c) for c in v)]


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def first_rows(rows, query_of):
    out = {}
    for i, v, *rest in rows:
        if query_of(i):
            out[i] = min(out.get(i, (v, *rest)), (v, *rest))
    return out


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_highest_products(spark, monkeypatch, block_rows):
    monkeypatch.setattr(pivot_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vectors, "QUERY_PART", 30)
    rows = invented(700)
    points = vectors.whole_vectors(table(spark, rows))
    got = pivot_search.highest_products(points, points.where("vec_id % 10 = 0")).collect()
    known, want = usable(rows), []
    for q, (vector, _) in first_rows(known, lambda i: i % 10 == 0).items():
        ranked = sorted((-product(vector, v), i) for i, v, _ in known if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_a_close_group_is_found_without_visiting_all_rings(spark):
    x = np.repeat(np.eye(3) * 256, 50, axis=0) + np.arange(150)[:, None] % 5
    points = spark.createDataFrame([(i, [int(c) for c in v]) for i, v in enumerate(x)], "id bigint, vector array<bigint>")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    _, rings, _ = pivot_search._index(points, 9 * 4096)
    import pandas as pd
    query, home = pd.Series([x[0]]), rings.first(pd.Series([x[0]]))
    assert len(rings.cell) > 3
    assert len(rings.rest(query, pd.Series([60000.0]), home)[0]) < len(rings.cell) / 2


def test_few_or_no_vectors(spark):
    few = vectors.whole_vectors(table(spark, [(0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1), (2, [0.5, 0.4], 2)]))
    assert [r.vec_id for r in pivot_search.highest_products(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [1, 2]
    assert pivot_search.highest_products(few.limit(0), few.limit(0)).count() == 0
    assert pivot_search.highest_products(few.where("vec_id = 0"), few.where("vec_id = 0")).count() == 0
    assert hard_negatives.mine_hard_negatives(few.limit(0), few.limit(0)).count() == 0
    found = hard_negatives.mine_hard_negatives(few, few.where("vec_id = 0")).collect()
    assert [(r.positive_id, r.negative_id) for r in found] == [(1, 2)]


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_hard_negatives(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vectors, "QUERY_PART", 30)
    rows = invented(700, seed=1)
    points = vectors.whole_vectors(table(spark, rows))
    got = hard_negatives.mine_hard_negatives(points, points.where("vec_id % 20 = 0")).collect()
    known, want = [r for r in usable(rows) if r[2] is not None], []
    for q, (vector, label) in first_rows(known, lambda i: i % 20 == 0).items():
        scored = sorted((-product(vector, v), i, other) for i, v, other in known if i != q)
        for high, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 80 * -high <= 100 * -s[0] <= 100 * -high][:5]
            want += [(q, positive, rank, i, -high, -score) for rank, (score, i, _) in enumerate(hard, 1)]
    assert len(want) > 100
    assert sorted(map(tuple, got)) == sorted(want)


def test_partial_index_finds_every_pair():
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(200, 30)) * 100 * np.linspace(2, 0.1, 30))
    q = np.floor(rng.normal(size=(20, 30)) * 100)
    for least in (rng.integers(20_000, 90_000, 20).astype(float), np.full(20, -1e300)):
        a, b, score = hard_negatives.PartialIndex(x).reaching(q, least)
        scores = q @ x.T
        assert set(zip(a, b, score)) == {(i, j, scores[i, j]) for i, j in zip(*np.nonzero(scores >= least[:, None]))}
