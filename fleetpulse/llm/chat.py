"""Chat transcripts to canonical turns.

A hidden Markov model reads a transcript line by line. Its states are the
roles, each beginning or continuing a turn; it observes speaker markers and the
shape of lines. Viterbi's algorithm finds the most likely states together, so
a turn whose marker is missing or ambiguous gets its role from the turns
around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Names that transcripts give to speakers.
SPEAKERS = {
    "system": "system", "instructions": "system", "context": "system",
    "user": "user", "human": "user", "question": "user", "q": "user", "customer": "user", "me": "user",
    "assistant": "assistant", "ai": "assistant", "answer": "assistant", "a": "assistant", "bot": "assistant", "agent": "assistant",
}
MARKER = re.compile(r"\s*[#*<\[(>]*\s*(\w{1,12})\s*[\])*]*\s*[:>]\**\s*")
HEADING = re.compile(r"\s*#+\s*(\w{1,12})\s*$")
START = len(ROLES) * 2      # the state before the first line


def marker(line: str) -> tuple[str, int]:
    """Whom a line's beginning names (a role, ``other`` or ``none``) and the marker's length."""
    found = HEADING.match(line) or MARKER.match(line)
    if not found:
        return "none", 0
    role = SPEAKERS.get(found[1].lower())
    return (role, found.end()) if role else ("other", 0)


def observe(lines: list[str]) -> list[tuple[str, str, str]]:
    """Per line its marker, its length and what it follows."""
    out, before = [], "start"
    for line in lines:
        bare = line.strip()
        size = "blank" if not bare else "short" if len(bare) < 60 else "medium" if len(bare) < 300 else "long"
        out.append((f"marker {marker(line)[0]}", f"size {size}", f"after {before}"))
        before = "blank" if not bare else "question" if bare.endswith("?") else "text"
    return out


@dataclass
class RoleModel:
    """Log-probabilities: ``moves[state, next state]`` and per observed feature one for each state."""

    moves: np.ndarray
    features: dict[str, np.ndarray]

    def states(self, lines: list[str]) -> list[int]:
        """The most likely states; of equally likely ones the first."""
        unseen = np.zeros(START)
        best, back = self.moves[START], []
        for n, observed in enumerate(observe(lines)):
            if n:
                through = best[:, None] + self.moves[:START]
                back.append(through.argmax(axis=0))
                best = through.max(axis=0)
            best = best + sum(self.features.get(f, unseen) for f in observed)
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def turns(self, text: str | None) -> list[tuple[str, str]]:
        """Role and text of each turn, without markers and outer white space; turns without text are left out."""
        if not text or not text.strip():
            return []
        lines, turns = text.split("\n"), []
        for n, (state, line) in enumerate(zip(self.states(lines), lines)):
            if state % 2 == 0 or n == 0:
                turns.append((ROLES[state // 2], [line[marker(line)[1]:]]))
            else:
                turns[-1][1].append(line)
        joined = [(role, "\n".join(part).strip()) for role, part in turns]
        return [turn for turn in joined if turn[1]]


def train_roles(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> RoleModel:
    """The model from turns with known roles, whose texts look as in transcripts.

    All turns are counted, in tasks; only counts per state and feature, a few
    hundred at most, reach the driver. Turns with other roles or without text
    are passed over.
    """
    known = turns.where(F.col(role_col).isin(*ROLES) & F.col(text_col).isNotNull())
    ordered = known.groupBy(conversation_col).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")))).alias("turns")) \
        .select(F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for roles, texts in zip(frame["roles"], frame["texts"]):
                lines, states = [], []
                for role, text in zip(roles, texts):
                    own = text.split("\n")
                    lines += own
                    states += [2 * ROLES.index(role)] + [2 * ROLES.index(role) + 1] * (len(own) - 1)
                for before, state, observed in zip([START, *states], states, observe(lines)):
                    seen.update([(state, f"from {before}"), *((state, f) for f in observed)])
        yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["state", "feature", "n"])

    found = ordered.mapInPandas(count, "state int, feature string, n bigint") \
        .groupBy("state", "feature").agg(F.sum("n").alias("n")).toPandas()
    table = {f: np.ones(START) for f in found["feature"]} | {f"from {s}": np.ones(START) for s in range(START + 1)}
    for state, feature, n in found.itertuples(index=False):
        table[feature][state] += n
    moves = np.array([table.pop(f"from {s}") for s in range(START + 1)])
    kinds = {f.split()[0] for f in table}
    totals = {k: sum(v for f, v in table.items() if f.split()[0] == k) for k in kinds}
    return RoleModel(np.log(moves / moves.sum(axis=1, keepdims=True)),
                     {f: np.log(v / totals[f.split()[0]]) for f, v in table.items()})


def render(turns: list[tuple[str, str]]) -> str:
    """Turns between role markers; the same markers within a text are broken up by a space."""
    return "".join(f"<|im_start|>{role}\n{text.replace('<|im_', '<| im_')}<|im_end|>\n" for role, text in turns)


def format_transcripts(transcripts: DataFrame, model: RoleModel, id_col: str = "conv_id",
                       text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_turns``, ``roles``, ``texts`` and the ``chat`` they render to.

    Null and blank transcripts have no turns and render to an empty text; of
    equally likely readings the first counts; repeated rows are read alike; an
    empty table gives an empty result; other columns are ignored.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def parse(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.turns(t) for t in texts]
        return pd.DataFrame({"n_turns": [len(t) for t in found], "roles": [[r for r, _ in t] for t in found],
                             "texts": [[x for _, x in t] for t in found], "chat": [render(t) for t in found]})

    parsed = F.pandas_udf(parse, "n_turns int, roles array<string>, texts array<string>, chat string")(F.col(text_col))
    return transcripts.select(F.col(id_col), parsed.alias("parsed")).select(id_col, "parsed.*")
