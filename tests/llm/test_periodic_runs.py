"""Periodic runs, against a search that tries every period at every place."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightdeck.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            equal = i + period < len(words) and words[i] == words[i + period]
            if equal and start is None:
                start = i
            if not equal and start is not None:
                end = i + period
                if end - start >= max(12, 2 * period):
                    found.setdefault((start, end), period)
                start = None
    return sorted((s, e, p) for (s, e), p in found.items())


def made_up(rng):
    words = [rng.choice("ab" if rng.random() < 0.5 else "abcd") for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 3)):
        unit = [rng.choice("abc") for _ in range(rng.randint(1, 12))]
        words += (unit * rng.randint(2, 9))[rng.randrange(len(unit)):]
        words += [rng.choice("ab") for _ in range(rng.randint(0, 5))]
    if rng.random() < 0.3:
        words = words[:60] * 2
    return words


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_a_full_search(seed):
    rng = random.Random(seed)
    texts = [made_up(rng) for _ in range(250)] + [list("ab" * 9 + "a" + "ba" * 9), ["x"] * 500, []]
    got = periodic_runs._runs_of(pa.array([" ".join(t) for t in texts]))
    for words, runs in zip(texts, got):
        want = plain_runs(words)
        assert sorted(map(tuple, runs.tolist())) == want, " ".join(words)
        assert [(r[0], r[2]) for r in runs.tolist()] == sorted((r[0], r[2]) for r in want)


def test_collapsed_texts(texts):
    rows = [(1, "One two " + "la  la\n" * 10 + "end"), (2, None), (3, " \t"), (4, "a b c " * 40_000), (5, "no run here"), (6, "é 日 " * 6)]
    found = texts(rows).select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.*").collect()
    got = {r.doc_id: (r.collapsed, [tuple(x) for x in r.runs]) for r in found}
    assert got == {1: ("One two la end", [(2, 20, 1)]), 2: ("", []), 3: ("", []), 4: ("a b c", [(0, 120_000, 3)]),
                   5: ("no run here", []), 6: ("é 日", [(0, 12, 2)])}
