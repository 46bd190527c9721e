"""Removed lines are exactly those in a run of enough words that occurred before."""

from __future__ import annotations

import random
import re

from fleetpulse.llm.line_dedup import remove_repeated_lines
from tests.llm.rows import clashing, frame, invented, odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, least):
    seen, out = set(), {}
    for i, text in sorted(rows):
        lines = text.split("\n")
        spoken = [k for k, line in enumerate(lines) if WORD.search(line)]
        gone = set()
        for s in range(len(spoken)):
            n = 0
            for e in range(s, len(spoken)):
                n += len(WORD.findall(lines[spoken[e]]))
                if n >= least:
                    run = tuple(lines[k] for k in spoken[s:e + 1])
                    if run in seen:
                        gone |= set(range(spoken[s], spoken[e] + 1))
                    seen.add(run)
        out[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_matches_a_plain_search(spark):
    rng = random.Random(5)
    pool = [invented(i, 1 + i % 9) for i in range(12)] + ["", " "]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 30)))) for i in range(60)]
    want = expected(rows, 10)
    got = {r.doc_id: r for r in remove_repeated_lines(frame(spark, rows), window_words=10).collect()}
    assert {i: r.text for i, r in got.items()} == want
    assert any(r.n_removed for r in got.values())


def test_last_short_line_of_a_repeated_passage_goes(spark):
    long, short = invented(1, 60), invented(2, 20)
    rows = [(1, f"{long}\nfirst"), (2, f"{long}\n{short}\nsecond"), (3, f"{long}\n\n{short}\nthird")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: f"{short}\nsecond", 3: "third"}


def test_odd_rows(spark):
    rows = odd_rows()
    got = remove_repeated_lines(clashing(frame(spark, rows)))
    texts = [(r.doc_id, r.text) for r in got.collect()]
    assert len(texts) == len(rows)
    assert (7, rows[7][1]) in texts and texts.count((8, "")) == 2
    assert remove_repeated_lines(frame(spark, rows).limit(0)).count() == 0
