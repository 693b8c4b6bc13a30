"""Prefix tries and subtree sums against plain walks over small trees."""

import hashlib
import random
from collections import defaultdict

from erpscope.llm.prefix_trie import prefix_trie
from erpscope.llm.tree_contraction import subtree_sums

# Made-up chat turns: (conv_id, turn, role, text).
TURNS = [
    (1, 0, "user", "hello there"), (1, 1, "assistant", "good day to you"), (1, 2, "user", "bye"),
    (2, 5, "user", "hello there"), (2, 9, "assistant", "good day to you"),
    (3, None, "user", "hello there"), (3, 1, "assistant", "what?"), (3, 1, "assistant", "what?"),
    (4, 0, None, None), (4, 1, "user", " \n"), (5, 0, "", ""), (5, 1, "user", "hello there"),
    (6, 0, "user:", "hello there"), (7, 0, "user", ":hello there"), (None, 0, "user", "hello there"),
    (10, 1, "user", "b"), (10, 0, "user", "a"), (11, 0, "user", "b"), (11, 1, "user", "a"),
]
TURNS += [(12, i, "user", f"step {i // 2}") for i in range(12)] + [(13, i, "user", f"step {i // 2}") for i in range(11)]


def plain_trie(turns, silent=()):
    convs = defaultdict(list)
    for c, *turn in sorted(turns, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        if c is not None:
            convs[c].append((turn[1] or "", turn[2] or ""))
    convs |= {c: [] for c in silent}
    members = defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
    rows = set()
    for key, own in members.items():
        below = [k for k in members if k[: len(key)] == key]
        leaf = lambda k: not any(len(o) == len(k) + 1 and o[:-1] == k for o in members)
        ends = ",".join(str(c) for c in own if len(convs[c]) == len(key))
        rows.add((
            own[0], len(key), members[key[:-1]][0] if key else None, len(own),
            sum(len(k) == len(key) + 1 for k in below), sum(map(leaf, below)),
            sum((len(members[k]) - 1) * len(k[-1][1].split()) for k in below if k),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def test_trie_equals_plain_walk(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = [tuple(r) for r in prefix_trie(turns).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(TURNS)
    # Turnless conversations belong to the root; extra columns and clashing names are ignored.
    more = spark.createDataFrame([(0, 1), (12, 1), (99, 1)], "conv_id long, depth int")
    got = {tuple(r) for r in prefix_trie(turns.selectExpr("*", "1 AS depth", "'x' AS node"), more).collect()}
    assert got == plain_trie(TURNS, silent=(0, 99))


def test_empty_trie(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(empty).collect() == []
    (root,) = prefix_trie(empty, spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves) == (3, 0, 1, 1)


def test_subtree_sums_of_a_forest(spark):
    rng = random.Random(5)
    # Two roots; half of the nodes continue a chain, so it is deep and has branches.
    parent = {0: None, 1: None} | {i: i - 1 if rng.random() < 0.9 else rng.randrange(i) for i in range(2, 150)}
    value = {i: rng.randrange(100) for i in parent}
    total = dict(value)
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            total[parent[i]] += total[i]
    tree = spark.createDataFrame([(i, p, value[i]) for i, p in parent.items()], "node long, parent long, size long")
    assert {tuple(r) for r in subtree_sums(tree, ["size"]).collect()} == set(total.items())
