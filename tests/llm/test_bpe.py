"""Ids and decoded texts are those of the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import bpe
from tests.llm.rows import clashing, frame, invented, odd_rows

MIXED = list("abcdefghijklmnopqrstuvwxyzABCéÉßñİıΣς0123456789!?'.,-_#  \n\t\r  \x1c\x85́😀漢字ǅﬁ") + \
    ["'s", "'re", "<|endoftext|>", "<|startoftext|>", "the", "ing", "tion", "aaaa", "<|end"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoder_equals_the_library(path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(MIXED, k=rng.randrange(60))) for _ in range(6000)]
    texts += ["".join(rng.choices("aeinorst", k=rng.randrange(1, 25))) for _ in range(6000)]
    texts += ["a" * n for n in range(40)] + ["ha" * n for n in range(40)]
    library = Tokenizer.from_file(path)
    encoder = bpe.TextEncoder(bpe.read_definition(path))
    for text, got, want in zip(texts, encoder.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert got.tolist() == want.ids, text


def test_documents_round_trip(spark, path):
    rows = odd_rows() + [(100 + i, invented(i, 200, 500)) for i in range(20)] + [(200, "a<|endoftext|>b")]
    library = Tokenizer.from_file(path)
    coded = bpe.decode_ids(bpe.encode_texts(bpe.coding_digests(clashing(frame(spark, rows)), path), path), path)
    got = coded.select("doc_id", "token_ids", "decoded", "coding.*").collect()
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        want.append((i, ids, decoded, len(ids), digest, hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert bpe.encode_texts(frame(spark, rows).limit(0), path).count() == 0


def test_caches_stay_small(path, monkeypatch):
    for name, size in (("CHUNK_CACHE", 20_000), ("WORD_CACHE", 10_000), ("BATCH_CHARS", 2000)):
        monkeypatch.setattr(bpe, name, size)
    encoder = bpe.TextEncoder(bpe.read_definition(path))
    texts = [invented(i, 100, 100_000) for i in range(300)] + ["word" * 5000]
    library = Tokenizer.from_file(path)
    assert [ids.tolist() for ids in encoder.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert len(encoder.chunks.recent) + len(encoder.chunks.older) < 600 and len(encoder.words.recent) < 600
