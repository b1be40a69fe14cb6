"""The prefix trie against one built node by node. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from clickspark.llm.prefix_trie import prefix_trie


def slow_trie(conversations):
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        parts = [below[c] for c in children[node]]
        below[node] = (sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts))
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), *below[node],
                   hashlib.sha256(",".join(str(i) for i in sorted(ids) if conversations[i] == node).encode()).hexdigest())
                  for node, ids in members.items())


def built(spark, conversations, partitions):
    turns = [(i, n, r, t) for i, c in conversations.items() for n, (r, t) in enumerate(c)]
    random.Random(1).shuffle(turns)
    earlier = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_trie(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                            spark.createDataFrame([(i,) for i in conversations], "conv_id long")).fillna(-1, "parent_conv_id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", earlier)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return sorted(map(tuple, found))


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_trie_equals_one_built_node_by_node(spark, partitions):
    rng = random.Random(partitions)
    words = ["", "hello", "Wie geht's?", "ok", "a longer answer than the others"]
    long_one = tuple(("user", str(i)) for i in range(100))
    conversations = {}
    for i in range(400):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(words)) for _ in range(rng.randint(0, 7))]
        conversations[i * 37] = tuple(turns)
    conversations |= {20_000 + i: (("user", "hello"), ("assistant", "ok")) for i in range(9000)}
    conversations |= {50_000: long_one, 50_001: long_one[:70], 50_002: (*long_one[:64], ("user", "x")), 50_003: long_one[:32]}
    assert built(spark, conversations, partitions) == slow_trie(conversations)


def test_nulls_repeats_and_other_columns(spark):
    turns = spark.createDataFrame([(1, 2, "user", "b", 0), (1, None, None, None, 0), (2, 1, "", "", 0), (None, 1, "user", "b", 0)],
                                  "c long, n long, role string, text string, depth int")
    found = prefix_trie(turns, turns.select("c"), "c", "n").orderBy("depth", "conv_id").select("conv_id", "depth", "n_convs").collect()
    assert list(map(tuple, found)) == [(None, 0, 3), (None, 1, 1), (1, 1, 2), (1, 2, 1)]


def test_no_conversations_and_only_empty_ones(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns, turns.select("conv_id")).count() == 0
    only = prefix_trie(turns, spark.range(3).withColumnRenamed("id", "conv_id")).collect()
    assert [tuple(r) for r in only] == [(0, 0, None, 3, 0, 1, 0, hashlib.sha256(b"0,1,2").hexdigest())]
