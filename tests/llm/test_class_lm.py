"""Base scores equal a plain count; the class model is a distribution and beats the base on unseen texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fleetpulse.llm import class_lm
from tests.llm.rows import clashing, frame, invented, odd_rows

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER)) + [""]


def test_base_scores_match_a_plain_count(spark):
    rows = odd_rows() + [(100 + i, invented(i, 100, 400 + i)) for i in range(40)]
    out = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(t for i, text in rows if not out[i] for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    got = class_lm.score_texts(clashing(frame(spark, rows)), held_out(), frequent=60, clustered=20, classes=5).collect()
    plain = lambda i, t: (str(i), out[i], len(tokens(t)), sum(x in counts for x in tokens(t)), n,
                          round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in tokens(t)), 6))
    found = [(str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got]
    assert sorted(found) == sorted(plain(*r) for r in rows)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_scores_follow_from_the_model_word_by_word(spark):
    rows = odd_rows() + [(100 + i, invented(i, 100, 400 + i)) for i in range(40)]
    docs, options = frame(spark, rows), dict(frequent=60, clustered=20, classes=5)
    seen = Counter(t for i, text in rows if i is None or zlib.crc32(str(i).encode()) % 7 != 2 for t in tokens(text))
    training = docs.where(~F.coalesce(held_out(), F.lit(False))).select(F.coalesce("text", F.lit("")).alias("text"))
    m = class_lm.train(training, class_lm.word_counts(training), **options)
    place = {w.decode(): i for w, i in m.words.items()}
    place[""] = m.words[class_lm.END.encode()]
    rare = {w: n for w, n in seen.items() if w not in place}
    assert len(rare) == m.rare_words > 0 and sum(rare.values()) == m.rare_tokens

    def score(text):
        total, before = 0.0, m.class_of[place[""]]
        for word in tokens(text):
            own = m.class_of[place.get(word, -1)]
            left = rare[word] - m.discount if word in rare else m.discount * len(rare) + 1
            total += m.transition[before, own] + (m.emission[place[word]] if word in place
                                                  else math.log10(left / (m.rare_tokens + 1)))
            before = own
        return total

    got = class_lm.score_texts(docs, held_out(), **options).collect()
    assert sorted((str(r.doc_id), round(r.score, 5)) for r in got) == sorted((str(i), round(score(t), 5)) for i, t in rows)


def test_model_sums_to_one_and_learns_word_order(spark):
    rng = random.Random(1)
    kinds = [[f"{k}{i}" for i in range(30)] for k in "abcd"]
    rows = [(i, " ".join(rng.choice(kinds[k % 4]) for k in range(rng.randrange(4), 60)) + f" once{i}") for i in range(400)]
    docs = frame(spark, rows)
    texts = docs.select("text")
    model = class_lm.train(texts, class_lm.word_counts(texts), frequent=110, clustered=100, classes=4)
    classes = model.class_of[:-1]
    for c in set(classes):
        assert abs(sum(10 ** model.emission[classes == c]) - 1) < 1e-9
    used = sorted({*model.class_of})
    assert np.allclose((10 ** model.transition[np.ix_(used, used)]).sum(axis=1), 1)
    letters = [{w[:1] for w, i in model.words.items() if i < 100 and classes[i] == c} for c in range(4)]
    assert sorted(map(sorted, letters)) == [[b"a"], [b"b"], [b"c"], [b"d"]]
    got = class_lm.score_texts(docs, held_out(), frequent=110, clustered=100, classes=4).where("held_out")
    base, score = got.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.8 * base


def test_neighbours_decide_the_class_of_words_outside_the_clustering(spark):
    rng = random.Random(2)
    kinds = [[f"{k}{i}" for i in range(40)] for k in "abcd"]
    weights = [20] * 8 + [1] * 32               # the first of each kind are the most frequent
    rows = [(i, " ".join(rng.choices(kinds[k % 4], weights)[0] for k in range(rng.randrange(4), 60))) for i in range(600)]
    texts = frame(spark, rows).select("text")
    model = class_lm.train(texts, class_lm.word_counts(texts), clustered=32, classes=4)
    letters = [{w[:1] for w, i in model.words.items() if model.class_of[i] == c} for c in range(4)]
    assert sorted(map(sorted, letters)) == [[b"a"], [b"b"], [b"c"], [b"d"]]
    assert len(model.words) == 161 and {*model.class_of[:160]} == {0, 1, 2, 3}


def test_best_class_is_that_of_the_highest_likelihood():
    rng = np.random.default_rng(3)
    follows = rng.integers(0, 30, (12, 12)).astype(float)
    of = np.array([0, 1, 2, 0, 1, 2, 3, 3, 3, 4, 4, 5])

    def likelihood(of):
        table = np.eye(6)[of].T @ follows @ np.eye(6)[of]
        return class_lm.plogp(table).sum() - class_lm.plogp(table.sum(axis=0)).sum() - class_lm.plogp(table.sum(axis=1)).sum()

    moved = np.arange(6, 11)
    others = follows * (1 - np.eye(12))
    got = class_lm.best_classes(np.eye(6)[of].T @ follows @ np.eye(6)[of], 3, of[moved], (others @ np.eye(6)[of])[moved],
                                (others.T @ np.eye(6)[of])[moved], follows.diagonal()[moved])
    assert [*got] == [max(range(3), key=lambda k: likelihood(np.where(np.arange(12) == w, k, of))) for w in moved]


def test_nothing_to_learn_from(spark):
    docs = frame(spark, [(1, "a b"), (2, None)])
    got = class_lm.score_texts(docs, F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in got] == [(0, 0, 0.0)] * 2
    assert class_lm.score_texts(docs.limit(0)).count() == 0
