"""Simple-8b coding of token ids: as many equally wide ids as fit share a 64-bit word.

The top 4 bits of a word select how many ids it holds and how wide they are; the
other 60 hold the ids, first id lowest. A value of over 60 bits takes two words,
an escape and the value itself. Ids are coded in blocks that begin at a word of
their own, so that all blocks are coded and decoded side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)  # ids in a word, by selector; each takes 60 // count bits
ESCAPE = 15
_COUNT = np.array([*COUNTS, 0, 1])
_U = np.uint64


_SHORT = np.array([v.bit_length() for v in range(1 << 16)], np.uint8)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    out, shift = np.zeros(values.shape, np.uint8), 0
    while (part := values >> _U(shift)).any():  # 16 bits at a time, lowest first
        bits = _SHORT[part & _U(0xFFFF)]
        np.copyto(out, bits + np.uint8(shift), where=bits > 0)
        shift += 16
        if shift == 64:
            break
    return out


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The coded words of all ids, and the number of words in each block."""
    if not len(ids):
        return np.zeros(0, _U), np.zeros(0, np.uint32)
    blocks = -(-len(ids) // BLOCK)
    values = np.zeros(blocks * BLOCK, _U)
    values[:len(ids)] = ids
    values = np.pad(values.reshape(blocks, BLOCK), ((0, 0), (0, COUNTS[0])))  # what follows a block counts as zeros
    lengths = np.full(blocks, BLOCK)
    lengths[-1] = len(ids) - (blocks - 1) * BLOCK
    bits = _bit_lengths(values)
    selector = np.full((blocks, BLOCK), ESCAPE, np.uint8)
    widest = bits[:, :BLOCK].copy()
    for count in range(1, COUNTS[0] + 1):  # larger counts replace smaller ones where they fit
        if count > 1:
            np.maximum(widest, bits[:, count - 1:count - 1 + BLOCK], out=widest)
        if count in COUNTS:
            fits = widest <= 60 // count
            if not fits.any():
                break
            selector[fits] = COUNTS.index(count)
    at, used, active, steps = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(active):  # one more word of every unfinished block
        start = at[active]
        chosen = selector[active, start]
        used[active] += 1 + (chosen == ESCAPE)
        steps.append((active, start, chosen, used[active] - 1))
        at[active] = start = start + _COUNT[chosen]
        active = active[start < lengths[active]]
    block, start, chosen, place = (np.concatenate(part) for part in zip(*steps))
    place += (np.cumsum(used) - used)[block]
    words = np.zeros(used.sum(), _U)
    for number in np.unique(chosen):
        rows = np.flatnonzero(chosen == number)
        if number == ESCAPE:
            words[place[rows] - 1] = _U(ESCAPE << 60)
            words[place[rows]] = values[block[rows], start[rows]]
            continue
        count = COUNTS[number]
        word = np.full(len(rows), int(number) << 60, _U)
        for k in range(count):
            word |= values[block[rows], start[rows] + k] << _U(60 // count * k)
        words[place[rows]] = word
    return words, used.astype(np.uint32)


def decode(words: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids in consecutive whole blocks of the given numbers of words."""
    selector = (words >> _U(60)).astype(np.uint8)
    step = _COUNT[selector]
    raw = []
    for i in np.flatnonzero(selector == ESCAPE):  # the word after an escape is a value, whatever it looks like
        if not raw or raw[-1] != i:
            raw.append(i + 1)
    if raw:
        step[raw] = 0
    block = np.repeat(np.arange(len(sizes)), sizes)
    before = np.cumsum(step) - step
    first = np.cumsum(sizes, dtype=np.int64) - sizes
    local = before - before[first][block]
    out = np.zeros((len(sizes), BLOCK + COUNTS[0]), _U)
    held = step > 0
    for number in np.unique(selector[held]):
        rows = np.flatnonzero(held & (selector == number))
        if number == ESCAPE:
            out[block[rows], local[rows]] = words[rows + 1]
            continue
        width = 60 // COUNTS[number]
        for k in range(COUNTS[number]):
            out[block[rows], local[rows] + k] = words[rows] >> _U(width * k) & _U((1 << width) - 1)
    return out[:, :BLOCK].reshape(-1)[:count]
