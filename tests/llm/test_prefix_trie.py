"""The conversations' prefix trie against a plain model that keeps every prefix."""

import hashlib
import random
from collections import defaultdict

import pytest

from eventide.llm import prefix_trie


def expected(turns, more=()):
    convs = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in turns:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: [t[2:] for t in sorted(said)] for conv, said in convs.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    found = []
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = {other[:len(node) + 1] for other in below} - {node}
        leaves = [n for n in below if not any(o[:len(n)] == n and len(o) > len(n) for o in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(conv) for conv in sorted(own) if len(paths[conv]) == len(node))
        found.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children),
                      len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def made_up(seed):
    """Short made-up turns, so that openings repeat; some null, none twice under one number."""
    rng = random.Random(seed)
    rows = []
    for conv in range(-3, 90):
        for turn in range(rng.choice([0, 1, 2, 3, 6])):
            rows.append((conv * 50, turn or None, rng.choice(["user", None]), rng.choice(["", "é", "hello", None])))
    return rows


@pytest.mark.parametrize("block", [prefix_trie.BLOCK, 2])
def test_nodes_equal_the_plain_model(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    turns = made_up(block) + [(5, i, "user", "long") for i in range(40)] + [(6, i, "user", "long") for i in range(39)]
    turns += [(None, 1, "user", "no id"), (7, 1, "user", "x" * 300_000)] + [(c, 0, "hot", "same") for c in range(1000, 1200)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "turn AS depth")
    more = spark.createDataFrame([(7,), (8,), (-9999,), (None,)], "conv_id long")
    got = sorted((tuple(r) for r in prefix_trie.prefix_trie(df, more).collect()), key=str)
    assert got == expected(turns, [7, 8, -9999])


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "MOST_COUNTERS", 1)
    monkeypatch.setattr(prefix_trie, "SLICE", 16)
    turns = made_up(9)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert sorted((tuple(r) for r in prefix_trie.prefix_trie(df).collect()), key=str) == expected(turns)


def test_no_conversations_give_no_nodes(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(df).collect() == []
