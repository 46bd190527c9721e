"""The rule measures equal a plain count per text, and the verdict follows the table."""

from __future__ import annotations

import re
from collections import Counter

from fleetpulse.llm import quality
from tests.llm.rows import clashing, frame, invented, odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_counts_and_base_rule_match_a_plain_count(spark):
    rows = odd_rows() + [(100 + i, invented(i, 60 + i, 3 + i)) for i in range(30)]
    got = quality.apply_rules(clashing(frame(spark, rows))).collect()
    as_tuple = lambda r: (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
    key = lambda t: tuple((x is None, x) for x in t)
    assert sorted(map(as_tuple, got), key=key) == sorted(((i, *counted(t)) for i, t in rows), key=key)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed and not r.failed_rules)


def test_rules_reject_junk_and_keep_prose(spark):
    prose = "the house of " + invented(3, 100, 3000).replace(" ", " and ")
    rows = [(1, prose), (2, invented(4, 100, 3000).replace(" ", " | ")),
            (3, prose.upper().replace(" ", "!! ")), (4, invented(5, 100, 3000))]
    assert {r.doc_id: r.kept for r in quality.apply_rules(frame(spark, rows)).collect()} == \
        {1: True, 2: False, 3: False, 4: False}


def test_filter_returns_whole_rows(spark):
    prose = "the house of " + invented(3, 100, 3000).replace(" ", " and ")
    docs = clashing(frame(spark, [(1, prose), (None, prose), (2, "short"), (3, None)]))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1]
    assert quality.keep_good(docs.limit(0)).count() == 0
