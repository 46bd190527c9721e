"""Groups of equal texts match a plain grouping, also when a large group is sorted in pieces."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.sort_dedup import group_equal_texts
from tests.llm.rows import clashing, frame, invented, odd_rows


@pytest.mark.parametrize("keep,pick", [("largest", max), ("smallest", min)])
@pytest.mark.parametrize("least_piece", [500, 7])
def test_groups_match_plain_grouping(spark, keep, pick, least_piece):
    rows = odd_rows() + [(1000 + i, "copied text") for i in range(60)] + [(2000 + i, invented(i % 9, 5)) for i in range(20)]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    got = group_equal_texts(clashing(frame(spark, rows)), keep=keep, least_piece=least_piece).collect()
    assert len(got) == len(rows)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    kept = defaultdict(int)
    for r in got:
        ids = by_hash[r.text_sha256]
        assert r.group_size == len(ids) and r.doc_id in ids
        assert r.keep_id == pick((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
        kept[r.text_sha256] += r.kept
    assert set(kept.values()) == {1} and len(kept) == len(groups)


def test_normalised_contents_and_empty_table(spark):
    docs = frame(spark, [(1, "A b"), (2, "a B"), (3, "c")])
    got = group_equal_texts(docs, normalise=F.lower)
    assert {(r.doc_id, r.keep_id) for r in got.collect()} == {(1, 1), (2, 1), (3, 3)}
    assert group_equal_texts(docs.limit(0)).count() == 0
