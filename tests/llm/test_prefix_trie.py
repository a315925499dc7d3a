"""Shared prefixes against a tree built turn by turn.  All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from txlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, prefix string, depth int"


def tree(convs: dict[int, list[tuple]]):
    """Nodes and ends as the operator describes them, by plain walking."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    return {(min(m), len(node)): (min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
                                  sorted(c for c in m if len(convs[c]) == len(node))) for node, m in members.items()}


def operator(df, convs=None, counters=None):
    nodes, ends = prefix_trie(df, convs, counters)
    stops = defaultdict(list)
    for r in ends.collect():
        stops[r.prefix].append(r.conv_id)
    out = {}
    for r in nodes.collect():
        at = stops[r.prefix] or ([r.conv_id] if r.n_convs == 1 and not r.n_children else [])
        assert (r.conv_id, r.depth) not in out
        out[r.conv_id, r.depth] = (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, sorted(at))
    return out


@pytest.mark.parametrize("counters", [8, None])
def test_nodes_equal_a_plain_tree(spark, counters):
    """Also with a sketch so small that nearly every prefix seems shared."""
    draw = random.Random(5)
    convs = {c: [(draw.choice(("user", "assistant")), draw.choice(("", "ä", "yes"))) for _ in range(draw.choice((1, 2, 3, 5)))] for c in range(-20, 80)}
    convs[90] = convs[91] = convs[7] + [("user", str(i)) for i in range(60)]
    convs[92] = convs[90][:40]
    rows = [(c, i, role, text, "x", 1) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    silent = spark.createDataFrame([(200,), (7,), (200,), (None,)], "conv_id long")
    assert operator(spark.createDataFrame(rows, SCHEMA), silent, counters) == tree(convs | {200: []})


def test_odd_rows(spark):
    rows = [(1, 5, "user", "b", "", 0), (1, None, None, None, "", 0), (1, 5, "user", "a", "", 0), (1, 5, "user", "a", "", 0), (None, 1, "user", "lost", "", 0), (2, 1, "", "", "", 0), (3, 1, "user", "x" * 200_000, "", 0), (4, 1, "user", "x" * 200_000, "", 0)]
    long = ("user", "x" * 200_000)
    assert operator(spark.createDataFrame(rows, SCHEMA)) == tree({1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("", "")], 3: [long], 4: [long]})
    assert operator(spark.createDataFrame([], SCHEMA)) == {}
