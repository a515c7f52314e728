"""The prefix trie against plain Python, on made-up chat turns."""

import hashlib
import random

import pytest

from telarana.llm import prefix_trie
from telarana.llm.prefix_trie import prefix_nodes, turn_sequences


def expected_nodes(talks):
    """``talks``: number -> list of (role, text)."""
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    children = {node: [other for other in below[node] if len(other) == len(node) + 1] for node in members}
    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(conv) for conv in sorted(convs) if len(talks[conv]) == len(node))
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below[node] if other)
        leaves = sum(not children[other] for other in below[node])
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_talks(rng):
    """Talks that often begin alike, exact copies, long ones, and one without turns."""
    talks = {conv: [(rng.choice(["user", ""]), rng.choice(["a", "é", ""])) for _ in range(rng.randrange(1, 6))] for conv in range(0, 90, 2)}
    base = [("user", "x")] * 40 + [("user", "y")] * 40
    talks |= {conv: base[: rng.choice([31, 32, 33, 64, 70, 80])] + [("bot", rng.choice("ab"))] * rng.randrange(3) for conv in range(1, 50, 2)}
    talks |= {conv: [("system", "same")] * 3 for conv in range(100, 140)}
    return talks


@pytest.mark.parametrize("range_turns", [prefix_trie.RANGE_TURNS, 40])
def test_nodes_match_plain_python(spark, monkeypatch, range_turns):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    talks = made_up_talks(random.Random(3))
    rows = [(conv, turn, role, text, "own") for conv, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    talks[500] = []
    # An extra column of a name that the operator uses itself.
    sequences = turn_sequences(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, depth string"))
    sequences = sequences.unionByName(spark.createDataFrame([(500, [], [])], sequences.schema))
    found = prefix_nodes(sequences).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == expected_nodes(talks)


def test_nulls_and_turn_order(spark):
    rows = [(1, 2, "bot", "late"), (1, None, None, "first"), (1, 1, "user", None), (2, 1, "", "first"), (2, 5, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    talks = {1: [("", "first"), ("user", ""), ("bot", "late")], 2: [("", "first"), ("user", "")]}
    assert {tuple(row) for row in prefix_nodes(turn_sequences(turns)).collect()} == expected_nodes(talks)


def test_no_or_only_empty_conversations(spark):
    none = turn_sequences(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert prefix_nodes(none).collect() == []
    empty = spark.createDataFrame([(i, [], []) for i in range(9)], none.schema)
    assert {tuple(row) for row in prefix_nodes(empty).collect()} == expected_nodes({i: [] for i in range(9)})
