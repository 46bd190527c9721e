"""Encoding and decoding with a byte-level BPE vocabulary of word pieces.

The distinct words of a batch go into a trie that is walked depth first. Each
node stands for a prefix and keeps one state, the last token of the prefix's
encoding: the encoding itself follows by stepping back over that token. Words
with a common beginning so share the work for it, and a new node only has to
find the one token that ends there and leaves the tokens before it as they are.
"""

from __future__ import annotations

import gc
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK_CACHE = 96 << 20      # bytes, per Python worker
WORD_CACHE = 32 << 20
CACHED_PAIRS = 200_000      # of tokens, about 30 MB
BATCH_CHARS = 2 << 20       # of texts that are split at once


class RecentCache:
    """Results for recent texts, up to about ``limit`` bytes; those not used lately go first."""

    def __init__(self, limit: int):
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.half = self.room = limit // 2

    def look_up(self, texts: Iterable[str]) -> dict[str, bytes | None]:
        recent, older = self.recent.get, self.older.get
        return {text: recent(text) or older(text) for text in texts}

    def keep(self, found: dict[str, bytes]) -> None:
        before = len(self.recent)
        self.recent |= found
        size = sum(map(len, found)) + sum(map(len, found.values())) + 200 * len(found)     # with objects and table
        self.room -= size * (len(self.recent) - before) // max(1, len(found))
        if self.room < 0:
            self.recent, self.older, self.room = {}, self.recent, self.half


class WordPieces:
    """A vocabulary with merge ranks; encodes words with the trie."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str):
        self.vocab, self.word_end = vocab, word_end
        self.rank: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            self.made_of.setdefault(vocab[left + right], (*pair, rank))
        self.apart: dict[tuple[int, int], bool] = {}
        whole = {t for t in vocab.values() if t not in self.made_of}
        for token, (left, right, rank) in self.made_of.items():  # parts come before what they make
            if left in whole and right in whole and self._no_merge_between(left, right, rank):
                whole.add(token)
        self.usable = {piece: token for piece, token in vocab.items() if token in whole}
        self.beginnings = {piece[:n] for piece in self.usable for n in range(len(piece) + 1)} | {""}

    def _no_merge_between(self, left: int, right: int, before: float) -> bool:
        """Whether no merge across the border of two neighbours comes earlier than ``before``.

        Takes the merges that made the neighbours back, latest first, and looks
        at each moment whether the symbols at the border would have been merged
        instead. Equal merges happen from left to right.
        """
        none = (-1, -1, -1)
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            (_, left_end, l_rank), (right_start, _, r_rank) = self.made_of.get(left, none), self.made_of.get(right, none)
            if l_rank < 0 and r_rank < 0:
                return True
            if l_rank > r_rank:
                left, before = left_end, l_rank
            else:
                right, before = right_start, r_rank + 1

    def _stay_apart(self, left: int, right: int) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= CACHED_PAIRS:
                self.apart.clear()
            known = self.apart[left, right] = self._no_merge_between(left, right, float("inf"))
        return known

    def _last_token(self, word: str, end: int, last: list[tuple[int, int, int]], suffix: str = "") -> tuple[int, int, int]:
        """The token that ends the encoding of ``word[:end]``, where it starts, and where the
        longest beginning of a piece that ends here starts: no later token can start before that."""
        reach = last[end - 1][2]
        while word[reach:end] not in self.beginnings:
            reach += 1
        for start in range(reach, end):
            token = self.usable.get(word[start:end] + suffix)
            if token is not None and (start == 0 or self._stay_apart(last[start][0], token)):
                return token, start, reach
        raise ValueError(f"the vocabulary has no symbol for the end of {word[:end]!r}")

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of each distinct word, given in the vocabulary's byte alphabet."""
        found: dict[str, list[int]] = {}
        last: list[tuple[int, int, int]] = [(-1, 0, 0)]     # by length of the prefix on the current path
        todo = [("", _trie(words))]
        while todo:
            path, node = todo.pop()
            depth = len(path)
            if path:
                del last[depth:]
                last.append(self._last_token(path, depth, last))
            for letter, below in node.items():
                if isinstance(below, dict):
                    todo.append((path + letter, below))
                    continue
                del last[depth + 1:]
                for end in range(depth + 1, len(below)):
                    last.append(self._last_token(below, end, last))
                token, start, _ = self._last_token(below, len(below), last, self.word_end)
                ids = [token]
                while start:
                    token, start, _ = last[start]
                    ids.append(token)
                found[below] = ids[::-1]
        return found


def _trie(words: Iterable[str]) -> dict:
    """Nodes by letter; a word is a leaf where no other one shares its path, or under "" where it ends."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while (below := node.get(word[depth:depth + 1])) is not None:
            depth += 1
            if isinstance(below, str):
                below = node[word[depth - 1]] = {below[depth:depth + 1]: below}
            node = below
        node[word[depth:depth + 1]] = word
    return root


class TextEncoder:
    """Texts to token ids with a tokenizer file's own normalisation, splitting and special tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or spec.get("decoder"):
            raise ValueError("a BPE vocabulary without prefixes and decoder is needed")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.pieces = WordPieces(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        library = Tokenizer.from_str(definition)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.piece = _pieces_by_id(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.special_ids = {i: array("i", [i]).tobytes() for i in self.special.values()}
        self.chunks, self.words = RecentCache(CHUNK_CACHE), RecentCache(WORD_CACHE)   # many chunks share a word

    def _words(self, chunk: str) -> list[str | int]:
        parts = self.special_pattern.split(chunk) if self.special_pattern else [chunk]
        out: list[str | int] = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += [word for word, _ in self.split(self.normalise(part))]
        return out

    def _chunk_ids(self, chunks: Iterable[str]) -> dict[str, bytes]:
        """Token ids of distinct chunks, as 32-bit integers."""
        ids = self.chunks.look_up(chunks)
        new = {chunk: self._words(chunk) for chunk, known in ids.items() if known is None}
        words = self.words.look_up({w for ws in new.values() for w in ws if isinstance(w, str)})
        found = self.pieces.encode([w for w, known in words.items() if known is None])
        words.update((word, array("i", pieces).tobytes()) for word, pieces in found.items())
        self.words.keep(words)
        words |= self.special_ids
        for chunk, parts in new.items():
            ids[chunk] = words[parts[0]] if len(parts) == 1 else b"".join([words[w] for w in parts])
        self.chunks.keep(ids)
        return ids

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """No word reaches over white space, so each distinct chunk between it is encoded once."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append((text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" "))
            chars += len(text or "")
            if chars > BATCH_CHARS:
                yield from self._joined(waiting)
                waiting, chars = [], 0
        yield from self._joined(waiting)

    def _joined(self, split: list[list[str]]) -> Iterator[np.ndarray]:
        ids = self._chunk_ids(set().union(*split))
        for chunks in split:
            yield np.frombuffer(b"".join(map(ids.__getitem__, chunks)), np.int32)


_encoders: dict[int, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    """One encoder per Python worker and vocabulary, so that its cache lasts over tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
        gc.freeze()     # or else garbage collection goes through the vocabulary again and again
    return _encoders[key]


def read_definition(path: str) -> str:
    """The tokenizer file's text; tasks get it by broadcast and need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text; null counts as empty, empty texts have none.

    ``tokenizer`` is the path of a tokenizer file. A column named ``ids_col``
    is replaced. Repeated rows and empty tables stay as they are.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([*_encoder(definition.value).encode(texts)], dtype=object)

    # or else the optimizer would encode the texts again for every use of the ids
    once = F.pandas_udf(ids, "array<int>").asNondeterministic()
    return docs.withColumn(ids_col, once(docs[text_col]))


def _pieces_by_id(definition: str) -> dict[int, str]:
    spec = json.loads(definition)
    return {i: piece for piece, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the tokens of each id list, special ones included, joined by spaces.

    A null list gives null. A column named ``text_col`` is replaced.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(_pieces_by_id(read_definition(tokenizer)))

    def text(ids: pd.Series) -> pd.Series:
        piece = pieces.value.__getitem__
        return pd.Series([None if x is None else " ".join(map(piece, x.tolist())) for x in ids], dtype=object)

    return encoded.withColumn(text_col, F.pandas_udf(text, "string")(encoded[ids_col]))


def coding_digests(docs: DataFrame, tokenizer: str, text_col: str = "text", name: str = "coding") -> DataFrame:
    """``docs`` with the size and digests of each text's token ids and of the text decoded from them.

    The struct ``name`` has ``n_tokens``, ``ids_sha256`` (of little-endian
    32-bit integers) and ``decoded_sha256``. It says the same as
    :func:`encode_texts` and :func:`decode_ids`, but neither ids nor decoded
    texts leave the Python worker. Null texts count as empty; repeated rows and
    empty tables stay as they are; a column named ``name`` is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def digests(texts: pd.Series) -> pd.DataFrame:
        encoder = _encoder(definition.value)
        piece = encoder.piece.__getitem__
        return pd.DataFrame([(len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(" ".join(map(piece, ids.tolist())).encode()).hexdigest())
                             for ids in encoder.encode(texts)], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    once = F.pandas_udf(digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string").asNondeterministic()
    return docs.withColumn(name, once(docs[text_col]))
