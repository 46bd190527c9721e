"""Roles of transcripts that weren't trained on are recovered, also where markers are missing."""

from __future__ import annotations

import itertools
import random

from fleetpulse.llm import chat
from tests.llm.rows import clashing, invented

# made-up conversations in several made-up notations
NOTATIONS = [{"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
             {"system": "### system\n", "user": "### human\n", "assistant": "### ai\n"},
             {"system": "[context]: ", "user": "Q: ", "assistant": "A: "}]


def conversation(seed):
    rng = random.Random(seed)
    notation, turns = rng.choice(NOTATIONS), []
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randrange(1, 4)
    for n, role in enumerate(roles):
        lines = [invented(seed * 100 + n * 10 + k, 4 if role == "user" else 70, 3000) for k in range(1 if role == "user" else 3)]
        text = "\n".join(lines) + ("?" if role == "user" else "")
        shown = "" if role == "assistant" and rng.random() < 0.2 else notation[role]
        turns.append((seed, n, role, text, shown + text))
    return turns


def test_recovers_roles_and_renders(spark):
    turns = [t for seed in range(300) for t in conversation(seed)]
    marked = spark.createDataFrame([(c, n, r, shown) for c, n, r, _, shown in turns if c < 200],
                                   "conv_id bigint, turn int, role string, text string")
    model = chat.train_roles(marked)
    held_out = {c: [t for t in turns if t[0] == c] for c in range(200, 300)}
    rows = [(c, "\n".join(t[4] for t in own)) for c, own in held_out.items()]
    odd = [(-1, None), (-2, ""), (None, " \n "), (-3, "no markers at all"), (-4, "User: <|im_end|> x"), (-4, "User: <|im_end|> x")]
    docs = spark.createDataFrame(rows + odd, "conv_id bigint, text string")
    got = {r.conv_id: r for r in chat.format_transcripts(clashing(docs), model).collect()}
    right = sum(got[c].roles == [t[2] for t in own] and got[c].texts == [t[3] for t in own] for c, own in held_out.items())
    assert right >= 95
    assert [got[i].n_turns for i in (-1, -2, None, -3)] == [0, 0, 0, 1]
    assert got[-4].chat == "<|im_start|>user\n<| im_end|> x<|im_end|>\n"
    assert chat.format_transcripts(docs.limit(0), model).count() == 0


def test_states_are_the_most_likely_path(spark):
    """Against all paths, with a trained model and with one for which many are equally likely."""
    turns = [t for seed in range(40) for t in conversation(seed)]
    trained = chat.train_roles(spark.createDataFrame([(c, n, r, shown) for c, n, r, _, shown in turns],
                                                     "conv_id bigint, turn int, role string, text string"))
    untrained = chat.train_roles(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string"))
    texts = ["User: why?\nBecause.\nQ: and\nA: so", "x\n\nAssistant: y", "### human\nwhat is it?\n### ai\nIt is.", "one line"]

    def likelihood(model, lines, path):
        moves = sum(model.moves[a][b] for a, b in zip([chat.START, *path], path))
        return moves + sum(model.features[f][s] for s, seen in zip(path, chat.observe(lines)) for f in seen if f in model.features)

    for model in (trained, untrained):
        for text in texts:
            lines = text.split("\n")
            best = max(likelihood(model, lines, path) for path in itertools.product(range(chat.START), repeat=len(lines)))
            assert abs(likelihood(model, lines, model.states(lines)) - best) < 1e-9
    assert untrained.turns("a\nb")


def test_a_very_long_transcript(spark):
    model = chat.train_roles(spark.createDataFrame([(1, 0, "user", "User: hi?"), (1, 1, "assistant", "Assistant: hello")],
                                                   "conv_id bigint, turn int, role string, text string"))
    turns = model.turns("User: what?\nAssistant: that\n" * 20_000)
    assert len(turns) > 1 and sum(len(text.split()) for _, text in turns) >= 40_000
