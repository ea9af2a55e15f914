"""The trie of conversations against one built turn by turn; subtree totals against a plain walk."""

import hashlib
import random

import pytest

from sluice.llm.prefix_trie import prefix_trie, subtree_totals

SCHEMA = "conv_id long, turn int, role string, text string, node string, chars string"


def plainly(conversations):
    """All columns of every node, from whole conversations as {id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(trie):
    return sorted(map(tuple, trie.collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_a_trie_built_turn_by_turn(spark, seed):
    rng = random.Random(seed)
    # Made-up turns: few different ones, so that many conversations share their beginnings and some are copies.
    conversations = {c * 1500: [(rng.choice(["user", "bot"]), rng.choice(["hi", "no", "ok 美\U0001f600"]))
                                for _ in range(rng.choice([0, 1, 2, 3, 6]))] for c in range(60)}
    chain = [("user", f"step {i}") for i in range(70)]
    conversations |= {1: chain, 2: chain, 3: chain[:50], 4: [*chain[:65], ("bot", "bye")]}
    rows = [(c, i, role, text, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)) == plainly(conversations)


def test_odd_rows(spark):
    rows = [(None, 1, "user", "lost", None, None), (7, None, None, "first", None, None), (7, 2, "user", None, None, None),
            (7, 2, "user", None, None, None), (8, -5, "", "first", None, None)]
    conversations = {7: [("", "first"), ("user", ""), ("user", "")], 8: [("", "first")]}
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == plainly(conversations)
    long_text = "word " * 200_000
    rows = [(i, 1, "user", long_text, None, None) for i in range(3)]
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == plainly({i: [("user", long_text)] for i in range(3)})


def test_no_conversations_and_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).count() == 0
    assert found(prefix_trie(empty, spark.createDataFrame([(3,), (2,)], "conv_id long"))) == plainly({2: [], 3: []})


def test_subtree_totals_of_random_trees(spark):
    rng = random.Random(9)
    # Wide and deep parts, long chains, and a second root.
    parents = {0: None, 1: None} | {i: rng.choice([i - 1, i - 1, i - 1, rng.randrange(i), 0]) for i in range(2, 400)}
    totals = {i: [i, 1] for i in parents}
    for i in sorted(parents, reverse=True):
        if parents[i] is not None:
            totals[parents[i]] = [a + b for a, b in zip(totals[parents[i]], totals[i])]
    nodes = spark.createDataFrame([(i, p, i, 1) for i, p in parents.items()], "node long, parent long, sum long, n long")
    assert {r.node: [r["sum"], r.n] for r in subtree_totals(nodes, ["sum", "n"]).collect()} == totals
