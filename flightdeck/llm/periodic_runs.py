"""Periodic runs in texts: stretches of words that repeat themselves with a fixed step.

A run is found by matching a block of it with the block's next occurrences close
by. Blocks have 2, 4, 8, ... words and overlap by half, so a run holds a whole
block of a size near its own, and the same block again one period later. Where a
block occurs is asked of a suffix array: all suffixes that begin with the block
stand together in it, and a wavelet tree over the array gives the first of them
behind a position. Occurrences of a block that is itself periodic come in
progressions, which are taken as a whole: their ends, and where two meet their
members, are the candidate periods. Each candidate is extended in both directions
as far as it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.llm.common import text_bytes, text_slices
from flightdeck.llm.word_hashes import BASE, mix, word_hashes

SHORTEST = 12  # words in a run
REPEAT = SHORTEST // 2  # words that every run repeats one period later, at least


class SuffixArray:
    """Suffixes in order, with the rank of every block of 2**k words; the last word must be unique."""

    def __init__(self, words: np.ndarray, owner: np.ndarray):
        size = len(words)
        self.ranks, key, step = [], words, 1
        while True:
            self.order = np.argsort(key, kind="stable")
            inside = key[self.order]
            same = inside[1:] == inside[:-1]
            first = np.concatenate([[0], np.where(same, 0, np.arange(1, size))])
            rank = np.empty(size, np.int32)
            rank[self.order] = np.maximum.accumulate(first)
            if not np.any(same & (owner[self.order[1:]] == owner[self.order[:-1]])):
                break  # no text repeats a block of this size
            self.ranks.append(rank)
            behind = np.zeros(size, np.int64)
            behind[:-step] = rank[step:] + 1
            key = rank * np.int64(size + 1) + behind
            step *= 2

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from a and b on are equal."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            length += (self.ranks[k][a + length] == self.ranks[k][b + length]).astype(np.int64) << k
        return length

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before a and b (a < b) are equal."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            at = a - length - (1 << k)
            equal = (at >= 0) & (self.ranks[k][np.maximum(at, 0)] == self.ranks[k][np.maximum(at, 0) + b - a])
            length += equal.astype(np.int64) << k
        return length


class WaveletTree:
    """Answers, for many ranges of an array of different numbers at once, which is the least number from a bound on."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(len(values)).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]).astype(np.int32), int(len(values) - ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The least number of at least ``bound`` in values[low:high], or -1."""
        a, b, smaller = low, high, np.zeros(len(low), np.int64)
        for bit, ones, zeros in self.levels:  # count the numbers below the bound
            up = (bound >> bit & 1).astype(bool)
            one_a, one_b = ones[a], ones[b]
            smaller += np.where(up, b - one_b - a + one_a, 0)
            a, b = np.where(up, zeros + one_a, a - one_a), np.where(up, zeros + one_b, b - one_b)
        missing = smaller >= high - low
        a, b, rest, found = low, high, np.where(missing, 0, smaller), np.zeros(len(low), np.int64)
        for bit, ones, zeros in self.levels:  # and take the next one in order
            one_a, one_b = ones[a], ones[b]
            left = b - one_b - a + one_a
            up = rest >= left
            rest = np.where(up, rest - left, rest)
            found |= up.astype(np.int64) << bit
            a, b = np.where(up, zeros + one_a, a - one_a), np.where(up, zeros + one_b, b - one_b)
        return np.where(missing, -1, found)


def _candidates(suffixes: SuffixArray, tree: WaveletTree, k: int):
    """Yield pairs (block start, candidate period) for blocks of 2**k words."""
    size, rank = 1 << k, suffixes.ranks[k]
    block = np.arange(0, len(rank) - size, size // 2)
    count = np.bincount(rank)
    block = block[count[rank[block]] > 1]
    low = rank[block].astype(np.int64)
    high, after = low + count[low], block + 1
    # A periodic block lies in a stretch from begin to end with that period; 0 marks other blocks.
    period, begin, end = (np.zeros(len(block), np.int64) for _ in range(3))
    while len(block):
        found = tree.successor(low, high, after)
        near = (found >= 0) & (found < block + 3 * size)
        block, low, high, period, begin, end, found = (x[near] for x in (block, low, high, period, begin, end, found))
        yield block, found - block
        after = found + 1
        known = period > 0
        first = np.flatnonzero(~known & (found - block <= size // 2))  # the block overlaps itself, so it is periodic
        last = np.flatnonzero(known)
        step = found[first] - block[first]
        period[first] = step
        begin[first] = block[first] - suffixes.behind(block[first], found[first])
        end[first] = found[first] + suffixes.ahead(block[first], found[first])
        after[first] = end[first] - size + 1
        if len(last):
            at, step = found[last], period[last]
            other = at - suffixes.behind(at, at + step)
            other_end = at + step + suffixes.ahead(at, at + step)
            yield block[last], other - begin[last]
            yield block[last], other_end - end[last]
            members = np.where(end[last] >= other, (np.minimum(other_end - size, block[last] + 3 * size) - at) // step + 1, 0)
            members = np.maximum(members, 0)
            row = np.repeat(np.arange(len(last)), members)
            place = np.arange(len(row)) - np.repeat(np.cumsum(members) - members, members)
            yield block[last][row], at[row] + place * step[row] - block[last][row]
            after[last] = other_end - size + 1


def find_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """All runs as rows (start, end, period), ordered by start, then period.

    ``words`` holds numbers that stand for the words of several texts, each text
    followed by a number of its own; ``owner`` is each one's text.
    """
    suffixes = SuffixArray(words, owner)
    if len(suffixes.ranks) < 3:
        return np.zeros((0, 3), np.int64)
    tree = WaveletTree(suffixes.order)
    runs = []
    for k in range(2, len(suffixes.ranks)):
        for block, period in _candidates(suffixes, tree, k):
            fits = (period > 0) & (block + period < len(words))
            block, period = block[fits], period[fits]
            start = block - suffixes.behind(block, block + period)
            end = block + period + suffixes.ahead(block, block + period)
            whole = end - start >= np.maximum(SHORTEST, 2 * period)
            runs.append(np.stack([start, end, period], axis=1)[whole])
    runs = np.concatenate(runs)
    runs = runs[np.lexsort(runs.T[::-1])]
    # Multiples of the smallest period span the same words; the smallest comes first.
    new = np.ones(len(runs), bool)
    new[1:] = np.any(runs[1:, :2] != runs[:-1, :2], axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of(texts: pa.Array) -> list[np.ndarray]:
    """The runs of every text, as rows (start, end, period) in its own word numbers."""
    words, owner = word_hashes(*text_bytes(texts))
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    # A run repeats some words one period on, so texts that repeat no such sequence need no search.
    count = len(words) - REPEAT + 1
    if count < 2:
        return out
    marks = owner[:count].astype(np.uint64)
    for i in range(REPEAT):
        marks = marks * np.uint64(BASE) + words[i:i + count]
    marks = mix(marks)
    order = np.argsort(marks)
    twice = order[1:][marks[order[1:]] == marks[order[:-1]]]
    chosen = np.unique(owner[twice])
    if not len(chosen):
        return out
    sizes = cuts[chosen + 1] - cuts[chosen] + 1
    starts = np.cumsum(sizes) - sizes
    ends = starts + sizes - 1
    place = np.arange(sizes.sum()) - np.repeat(starts, sizes) + np.repeat(cuts[chosen], sizes)
    numbers = np.unique(words[np.minimum(place, len(words) - 1)], return_inverse=True)[1].astype(np.int64)
    numbers[ends] = len(words) + np.arange(len(chosen))
    runs = find_runs(numbers, np.repeat(np.arange(len(chosen)), sizes))
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, :2] -= starts[text][:, None]
    for i, part in zip(chosen, np.split(runs, np.searchsorted(text, np.arange(1, len(chosen))))):
        out[i] = part
    return out


def collapse(text: str | None, runs: np.ndarray) -> str:
    """The text's words with one period left of each run, joined by single spaces."""
    words = (text or "").encode().split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def periodic_runs(text: Column) -> Column:
    """A struct of the text's runs and the text without their repetitions.

    ``runs`` lists start (a word's number from 0), length and period of every
    stretch of at least 12 words and two periods that cannot be extended, by start,
    then period. ``collapsed`` has the words that no run repeats, joined by single
    spaces. Words stand between white space. Null and empty texts have no runs and
    collapse to an empty text.
    """

    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for part in text_slices(texts):
            new = _runs_of(part)
            collapsed += map(collapse, part.to_pylist(), new)
            runs += new
        rows = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
        items = pa.StructArray.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1] - rows[:, 0]), pa.array(rows[:, 2])],
                                           names=["start", "length", "period"])
        offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), items), pa.array(collapsed, pa.string())],
                                          names=["runs", "collapsed"])

    return found(text)
