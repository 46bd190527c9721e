"""The trie equals one that is built in memory, turn by turn."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from fleetpulse.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, block int, key_a string, depth int"


def expected(conversations):
    """``conversations``: id to its list of (role, text)."""
    members, ends = {}, {}
    for conv, path in conversations.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
        ends.setdefault(tuple(path), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children(node),
                     sum(not children(n) for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                     sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return sorted(rows, key=str)


def built(turns, conversations=None):
    nodes, ends = prefix_trie.build_trie(turns, conversations)
    found = nodes.join(prefix_trie.ends_digest(ends), prefix_trie.NODE, "left").drop("key_a", "key_b", "depth_")
    nothing = sha256(b"").hexdigest()
    columns = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()
    return sorted((tuple(nothing if c == "ends_sha256" and r[c] is None else r[c] for c in columns) for r in found.collect()), key=str)


@pytest.mark.parametrize("span", [2, 4096])
def test_trie_of_made_up_conversations(spark, monkeypatch, span):
    monkeypatch.setattr(prefix_trie, "SPAN", span)
    rng = random.Random(4)
    said = [("user", "hi"), ("user", "help 😀"), ("assistant", "hi"), ("", ""), ("assistant", "é" * 30)]
    conversations = {i: [rng.choice(said[:2 + i % 4]) for _ in range(rng.randrange(9))] for i in range(-5, 60)}
    conversations |= {i: conversations[7] + [said[0]] * 3 for i in range(100, 150)}     # a large group of copies
    conversations[200] = [rng.choice(said) for _ in range(60)]
    conversations[201] = conversations[200][:50]
    rows = [(conv, n * 2 if n else None, role or None, text or None, 1, "x", 2) for conv, path in conversations.items() for n, (role, text) in enumerate(path)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 1, "x", 2)], SCHEMA).repartition(5)
    names = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    assert built(turns, names) == expected(conversations)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 1, "user", "a", 1, "x", 2)] * 2 + [(2, 1, "user", "a", 1, "x", 2)]
    turns = spark.createDataFrame(rows, SCHEMA)
    a = ("user", "a")
    assert built(turns) == expected({1: [a, a], 2: [a]})
    assert built(turns.limit(0)) == []
    assert built(turns.limit(0), turns.select("conv_id").limit(1)) == expected({1: []})
