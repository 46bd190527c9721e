"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton reports every vocabulary piece that ends at a
position; dynamic programming carries the best score and its number of pieces
from position to position. Among equal scores the piece that starts earliest
wins, as in the tokenizer.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"            # stands for a space in pieces
UNKNOWN_PENALTY = 10.0      # how far an unknown character scores below the worst piece
CACHED_STRETCHES = 500_000  # per Python worker; the cache starts again when it is full


class PieceCounter:
    """Counts for texts under the pieces and scores of a vocabulary file's content."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(len(self.library)) if not (
            self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i))]
        pieces = {self.library.id_to_piece(i): self.library.get_score(i) for i in ids}
        if any(SPACE in piece.lstrip(SPACE) or re.search(r"[\n\t]", piece) for piece in pieces):
            raise ValueError("pieces that reach over a space or line aren't supported")
        self.has_bytes = any(self.library.is_byte(i) for i in range(len(self.library)))
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        # no piece reaches into such a stretch from the one before it, so each is scored on its own
        self.stretches = re.compile(rf"{SPACE}*[^{SPACE}\n\t]+|{SPACE}+|[\n\t]+").findall
        self.known: dict[str, tuple[int, float]] = {}

    def best(self, stretch: str) -> tuple[int, float]:
        """Number of pieces and score of the best split."""
        n = len(stretch)
        score, count, unknown = [0.0] + [None] * n, [0] * (n + 1), [False] * (n + 1)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for last, match in self.matches.iter(stretch):      # longest first for each end
            ending[last + 1].append(match)
        for end in range(1, n + 1):
            single = False
            for length, own in ending[end]:
                single = single or length == 1
                total = score[end - length] + own
                if score[end] is None or total > score[end]:
                    score[end], count[end] = total, count[end - length] + 1
            if not single:
                total = score[end - 1] + self.unknown
                if score[end] is None or total > score[end]:
                    size = len(stretch[end - 1].encode()) if self.has_bytes else int(not unknown[end - 1])
                    score[end], count[end], unknown[end] = total, count[end - 1] + size, True
        return count[n], score[n]

    def count(self, text: str | None) -> tuple[int, float]:
        """Of a whole text; null and empty texts have no pieces."""
        if len(self.known) > CACHED_STRETCHES:
            self.known.clear()
        pieces, total, known = 0, 0.0, self.known
        for stretch in self.stretches(self.library.normalize(text or "")):
            found = known.get(stretch)
            if found is None:
                found = known[stretch] = self.best(stretch)
            pieces += found[0]
            total += found[1]
        return pieces, total


_counters: dict[int, PieceCounter] = {}


def _counter(model: bytes) -> PieceCounter:
    """One counter per Python worker and vocabulary, so that its cache lasts over tasks."""
    key = hash(model)
    if key not in _counters:
        _counters.clear()
        _counters[key] = PieceCounter(model)
    return _counters[key]


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_tokens, score`` of the best split of the whole text.

    ``vocabulary`` is the path of a sentencepiece file; its content is
    broadcast. Unknown characters count as their bytes if the vocabulary has
    those, else a run of them as one. Null texts count as empty; repeated
    rows are counted alike; an empty table gives an empty result; other columns
    are ignored.
    """
    with open(vocabulary, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def counts(texts: pd.Series) -> pd.DataFrame:
        counter = _counter(model.value)
        return pd.DataFrame([counter.count(t) for t in texts], columns=["n_tokens", "score"])

    counted = F.pandas_udf(counts, "n_tokens bigint, score double")(F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), counted.alias("found")).select("doc_id", "found.*")
