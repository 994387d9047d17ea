"""The trie of conversation beginnings against one built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tasador.llm.prefixes import prefix_trie


def plainly(convs):
    """Builds every node of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("width", [2, 1 << 16])
def test_equals_a_plain_trie(spark, width):
    """The turns are made up; a tiny sketch leaves nearly all nodes to the exact grouping."""
    rng = random.Random(4)
    convs = {c: [(rng.choice(["user", "tool"]), rng.choice(["", "hi", "é", "so long"])) for _ in range(rng.randint(0, 5))]
             for c in range(0, 160, 2)}
    convs |= {c: [("user", "same"), ("assistant", "again")] for c in range(1001, 1060)} | {7: [("user", "u" * 100_000)]}
    rows = [(c, t, role, text, "clash") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, digest string").repartition(3)
    got = prefix_trie(turns, spark.createDataFrame([(c,) for c in convs], "conv_id long"), width=width)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plainly(convs)


def test_nulls_and_no_conversations(spark):
    rows = [(1, None, None, "a"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "", "a"), (None, 1, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = sorted((tuple(r) for r in prefix_trie(turns).collect()), key=str)
    assert got == plainly({1: [("", "a"), ("user", ""), ("user", "")], 2: [("", "a")]})
    assert prefix_trie(turns.where(F.lit(False))).count() == 0
