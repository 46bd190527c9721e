"""Counts equal the library's own best split, and an exhaustive search on short texts."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from fleetpulse.llm.token_counts import PieceCounter, count_tokens
from tests.llm.rows import clashing, frame, invented, odd_rows


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def counter(path):
    with open(path, "rb") as file:
        return PieceCounter(file.read())


def test_words_split_as_in_the_library(path, counter):
    with open(path, "rb") as file:
        model = bytearray(file.read())
    kind = model.rfind(b"\x18\x02")         # the trainer's model type, BPE; 1 is unigram
    model[kind + 1] = 1
    library = SentencePieceProcessor(model_proto=bytes(model))
    rng = random.Random(2)
    words = invented(1, 3000, 3000).split(" ")
    words += ["".join(rng.choices("aeinorst,.é", k=rng.randrange(1, 14))) for _ in range(10_000)]
    for word in words:
        assert counter.count(word)[0] == len(library.encode(word)), word
    for at in range(0, len(words), 40):     # over many words the library may settle for less than the best split
        text = " ".join(words[at:at + 40])
        ids = library.encode(text)
        count, score = counter.count(text)
        assert score >= sum(map(library.get_score, ids)) and abs(count - len(ids)) <= 4


def test_equals_exhaustive_search(counter):
    scores = {counter.library.id_to_piece(i): counter.library.get_score(i) for i in range(259, len(counter.library))}

    def search(rest):
        """Best total over all splits."""
        if not rest:
            return 0.0
        options = [scores[rest[:k]] + search(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in scores]
        if rest[0] not in scores:
            options.append(counter.unknown + search(rest[1:]))
        return max(options)

    for text in ("▁the", "▁▁in", "▁station", "▁a׿b", "\U0001f9ff\U0001f9ffx", "▁anderen"):
        assert counter.best(text)[1] == search(text)
    assert counter.count("\n\n")[0] == 3 and counter.count("\U0001f9ff")[0] == 5


def test_odd_rows(spark, path, counter):
    rows = odd_rows()
    got = count_tokens(clashing(frame(spark, rows)), path).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, *counter.count(t))) for i, t in rows)
    assert count_tokens(frame(spark, rows).limit(0), path).count() == 0
