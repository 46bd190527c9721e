"""Removed bytes are exactly those that a search over all strings of the corpus finds."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from fleetpulse.llm import repeated_bytes
from tests.llm.rows import clashing, frame, invented, odd_rows


def expected(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[p:p + length] for _, b in data for p in range(len(b) - length + 1))
    out = []
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                gone[p:p + length] = True
        out.append((i, len(b), int(gone.sum()), len(repeated_bytes.runs(gone)[0]),
                    bytes(np.frombuffer(b, np.uint8)[~gone])))
    return out


def corpus():
    rng = random.Random(4)
    passages = [invented(i, rng.randrange(5, 60), 3000) for i in range(15)]
    rows = odd_rows() + [(50, "ab" * 400), (51, "x" * 30 + "abc" * 200), (52, "aab" * 100 + "z")]
    for i in range(80):
        parts = [invented(1000 + i * 9 + k, rng.randrange(1, 40), 3000) for k in range(4)]
        for p in rng.choices(passages, k=3):
            parts.insert(rng.randrange(len(parts)), p[rng.randrange(30):])
        rows.append((100 + i, " ".join(parts)))
    return rows


@pytest.mark.parametrize("length,most", [(200, 4000), (40, 4000), (60, 3)])
def test_matches_a_plain_search(spark, length, most):
    rows = corpus()
    got = repeated_bytes.remove_repeated_bytes(clashing(frame(spark, rows)), length, most_in_shard=most).collect()
    found = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str)
    assert found == sorted(expected(rows, length), key=str)


def test_suffix_order():
    rng = np.random.default_rng(1)
    for letters, n in ((2, 300), (3, 500), (26, 800), (1, 50)):
        text = np.append(rng.integers(97, 97 + letters, n), 255).astype(np.uint8)
        raw = text.tobytes()
        assert repeated_bytes.suffix_array(text, n + 1).tolist() == sorted(range(n + 1), key=lambda i: raw[i:] + b"\xff" * i)


def test_empty_table(spark):
    assert repeated_bytes.remove_repeated_bytes(frame(spark, odd_rows()).limit(0)).count() == 0
