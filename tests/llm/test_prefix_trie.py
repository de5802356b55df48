"""The prefix trie of conversations, against one built turn by turn in plain Python."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from flightdeck.llm import prefix_trie


def plain_trie(rows, ids):
    """Nodes as (conv_id, depth, parent, members, children, leaves, saved, digest of the ids that end there)."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(turns[c])) for c in {*turns, *ids}}
    members = defaultdict(list)
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members[whole[conv][:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        inner = [below(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(i[0] for i in inner) or 1, own + sum(i[1] for i in inner)

    ends = lambda node: ",".join(str(c) for c in members[node] if whole[c] == node)
    return sorted((m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), *below(node),
                   hashlib.sha256(ends(node).encode()).hexdigest()) for node, m in members.items())


def by_node(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK", 8)  # so that the ids of equal conversations span several chunks
    rng, rows = random.Random(4), []
    for conv in range(120):  # made-up turns
        rows += [(conv * 3, turn, ("user", "assistant")[turn % 2], rng.choice(["hi", "é 日本", "no"])) for turn in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "same") for c in range(1000, 1040) for t in (1, 0)]
    rows += [(2000, None, None, None), (2000, 1, "user", "x"), (2001, 0, "", ""), (2001, 1, "user", "x"), (None, 0, "user", "hi"), (3, 0, "aside", "again")]
    rows += [(5000, t, "user", str(t % 7)) for t in range(5)] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("clash"))
    got = by_node(prefix_trie.prefix_trie(turns.repartition(5), spark.createDataFrame([(7000,), (7001,), (0,)], "conv_id long")))
    assert got == plain_trie(rows, [7000, 7001, 0])


def test_no_conversations_and_only_empty_ones(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(none).count() == 0
    got = by_node(prefix_trie.prefix_trie(none, spark.createDataFrame([(2,), (1,)], "conv_id long")))
    assert got == plain_trie([], [1, 2])
