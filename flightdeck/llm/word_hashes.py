"""Hashes of all words in a batch of texts, computed on their bytes at once."""

from __future__ import annotations

import numpy as np

PIECE = 1 << 20  # bytes hashed at a time
BASE = 0x9E3779B97F4A7C15 | 1  # odd, so that its powers can be inverted modulo 2**64
SPACES = b"\t\n\x0b\x0c\r"
PLAIN = bytes(32 if c in SPACES else c for c in range(256))                        # words stand between white space
LOWER = bytes(c + 32 if 65 <= c <= 90 else PLAIN[c] for c in range(256))           # and A-Z counts as a-z


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        powers = np.full(count, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)  # an odd multiplier that spreads the bits
    return x ^ (x >> np.uint64(29))


def word_hashes(data: np.ndarray, ends: np.ndarray, fold: bytes = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in the texts, and the number of the text that each word is in.

    ``data`` holds the UTF-8 bytes of all texts, ``ends`` where they begin and end.
    ``fold`` says what each byte counts as; words are what stands between blanks.
    """
    table = np.frombuffer(fold, np.uint8)
    hashes, starts = [], []
    powers = inverse = None
    at, edge = 0, np.zeros(len(data) + 1, bool)
    edge[ends] = True
    while at < len(data):
        stop = min(at + PIECE, len(data))
        while True:  # end between words, or at the end of a text
            folded = table[data[at:stop]]
            cuts = np.flatnonzero(folded == 32)
            if stop == len(data) or len(cuts):
                break
            stop = min(stop + PIECE, len(data))
        if stop < len(data):
            stop = at + int(cuts[-1]) + 1
            folded = folded[:stop - at]
        solid = folded != 32
        begins = solid.copy()
        begins[1:] &= ~solid[:-1] | edge[at + 1:stop]
        finishes = solid.copy()
        finishes[:-1] &= ~solid[1:] | edge[at + 1:stop]
        first, last = np.flatnonzero(begins), np.flatnonzero(finishes)
        if powers is None or len(powers) < len(folded):
            powers, inverse = _powers(max(len(folded), PIECE if len(data) > PIECE else 1))
        sums = np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * powers[:len(folded)], dtype=np.uint64)
        before = np.where(first > 0, sums[first - 1], np.uint64(0))
        hashes.append(mix((sums[last] - before) * inverse[first]))
        starts.append(first + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.searchsorted(ends, np.concatenate(starts), side="right") - 1
