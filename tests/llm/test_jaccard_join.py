"""The shingle join, against comparing every pair of texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from flightdeck.llm import jaccard_join


def plain_groups(rows):
    """(doc_id, set size, smallest doc_id reachable) of every row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    smallest = {}
    for r, (doc_id, _) in zip(root, rows):
        smallest[r] = min((x for x in (smallest.get(r), doc_id) if x is not None), default=None)
    return sorted(((d, len(s), smallest[r]) for (d, _), s, r in zip(rows, sets, root)), key=str)


def near_copies(rng, count, length):
    base = [f"w{rng.randrange(3000)}" for _ in range(length)]
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randint(0, max(1, length // 30))):
            words[rng.randrange(length)] = f"x{rng.randrange(3000)}"
        yield " ".join(words[rng.randrange(3):])


@pytest.mark.parametrize("block", [1024, 8])
def test_groups_equal_all_pairs(texts, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)  # small blocks split the groups of near copies
    rng, rows = random.Random(block), []
    for count, length in [(60, 80), (40, 12), (30, 300), (5, 6), (20, 2000)]:
        rows += [(len(rows) * 3 + i, t) for i, t in enumerate(near_copies(rng, count, length))]
    rows += [(900 + i, " ".join(f"y{rng.randrange(50)}" for _ in range(rng.randint(1, 40)))) for i in range(60)]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one two"), (2004, "ONE  two"), (2005, "one two three"), (None, rows[0][1]), (None, "alone here"), rows[5], rows[5]]
    got = jaccard_join.similar_texts(texts(rows).withColumns({c: F.lit("clash") for c in ("n", "id", "root", "text_a")})).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_groups(rows)


def test_no_documents(texts):
    assert jaccard_join.similar_texts(texts([(1, "a")]).limit(0)).count() == 0
    assert [tuple(r) for r in jaccard_join.similar_texts(texts([(1, None)])).collect()] == [(1, 0, 1)]


def test_texts_of_no_shared_bucket_are_left_out_before_the_shuffle(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    left = jaccard_join.probable(rows, rows.filter("id % 100 = 7"), "key")
    assert left.columns == rows.columns and left.filter("id % 100 = 7").count() == 200 and left.count() < 2500
    assert jaccard_join.probable(rows, rows.limit(0), "key").count() == 0
