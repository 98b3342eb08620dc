"""The conversation trie against a plain-Python version, on small conversations made up for the tests."""

import random
from hashlib import sha256

import pytest

from rookery.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, key string, depth int"


def expected(conversations):
    """All nodes, from ``{conv_id: [(role, text)]}``."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(more) == len(other) + 1 and more[:-1] == other for more in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode().split()) for other in below if other)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
               sha256(ends.encode()).hexdigest())


def nodes(gathered):
    return [tuple(r) for r in prefix_trie.conversation_trie(gathered).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]


@pytest.mark.parametrize("most", [0, 3, 500])
def test_trie_equals_plain_python(spark, monkeypatch, most):
    monkeypatch.setattr(prefix_trie, "TASK_CONVERSATIONS", most)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 3)
    rng = random.Random(3)
    turns = [("user", "hi there"), ("user", ""), ("", "hi there"), ("bot", "Good day to\tyou \U0001F642")]
    made = {i: [rng.choice(turns[:rng.choice([1, 4])]) for _ in range(rng.choice([0, 1, 2, 2, 3, 6]))] for i in rng.sample(range(-20, 400), 60)}
    made |= {i: [turns[0], turns[3]] for i in range(500, 540)}
    gathered = spark.createDataFrame(list(made.items()), f"conv_id long, turns {prefix_trie.TURNS}").repartition(3)
    assert sorted(nodes(gathered), key=str) == sorted(expected(made), key=str)


def test_turns_are_ordered_and_missing_values_are_empty(spark):
    rows = [(1, 2, "b", "late", "k", 9), (1, None, None, "x", "k", 9), (1, 0, "a", None, "k", 9), (1, 0, "a", None, "k", 9),
            (None, 1, "a", "nobody's", "k", 9), (2, 5, "", "x", "k", 9)]
    gathered = prefix_trie.gather_turns(spark.createDataFrame(rows, SCHEMA))
    made = {r.conv_id: [tuple(t) for t in r.turns] for r in gathered.collect()}
    assert made == {1: [("", "x"), ("a", ""), ("a", ""), ("b", "late")], 2: [("", "x")]}
    assert sorted(nodes(gathered), key=str) == sorted(expected(made), key=str)
    assert nodes(prefix_trie.gather_turns(spark.createDataFrame([], SCHEMA))) == []


def test_one_very_long_conversation(spark):
    made = {1: [("user", str(i // 2)) for i in range(3000)], 2: [("user", "0")] * 2}
    gathered = spark.createDataFrame(list(made.items()), f"conv_id long, turns {prefix_trie.TURNS}")
    found = prefix_trie.conversation_trie(gathered.limit(2))
    assert found.count() == 3001 and found.agg({"saved_tokens": "max"}).first()[0] == 2
