"""The tree of shared beginnings against one built from dictionaries.

The conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tallyline.llm.conversation_trie import prefix_nodes

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Rows of all nodes, by visiting every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        children = [rows[m] for m in members if len(m) == len(node) + 1 and m[:-1] == node]
        size = len(node[-1][1].encode()) if node else 0
        rows[node] = (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                      len(children), sum(c[5] for c in children) or 1,
                      sum(c[6] for c in children) + size * (len(members[node]) - 1),
                      hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
    return set(rows.values())


def nodes(spark, rows, more=(), partitions=8):
    turns = spark.createDataFrame([(*r, "theirs") for r in rows], SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = prefix_nodes(turns, spark.createDataFrame([(c,) for c in more], "conv_id bigint") if more else None)
        rows = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_nodes_equal_a_plain_tree(spark, partitions):
    rnd = random.Random(partitions)
    said = [("user", "a"), ("user", "bé"), ("bot", "a"), ("", "ccc")]
    conversations = {c: rnd.choices(said, (6, 3, 2, 1), k=rnd.randrange(7)) for c in rnd.sample(range(10_000), 300)}
    # A third of all conversations are the same one, and another begins with it.
    conversations |= {c: said[:3] for c in range(20_000, 20_150)} | {5: said[:3] + said[:1] * 30}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rnd.shuffle(rows)
    assert nodes(spark, rows, list(conversations), partitions) == tree_of(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 3, None, None), (2, 7, "user", "first"), (2, 8, "", ""),
            (None, 1, "user", "no conversation"), (3, 1, "x", "same turn"), (3, 1, "x", "same turn"),
            (4, 1, "user", "y" * 100_000)]
    first, same = ("user", "first"), ("x", "same turn")
    expected = {1: [first, ("", "")], 2: [first, ("", "")], 3: [same, same], 4: [("user", "y" * 100_000)]}
    assert nodes(spark, rows) == tree_of(expected)
    assert nodes(spark, [], [9, 9]) == tree_of({9: []})
    assert nodes(spark, []) == set()
