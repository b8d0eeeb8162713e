"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word select how many numbers it holds and how wide
they are; the other 60 bits hold the numbers, the first one lowest.  Selector
0 is an escape: the next word is one number as it is.
"""

from __future__ import annotations

import numpy as np

#: Numbers in a word and bits of each, by selector from 1.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
           (2, 30), (1, 60))
_ESCAPE = np.uint64(1 << 60)


def pack(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack lists laid end to end; returns the words and the first word of each list, and at last their number.

    Each word takes as many of the next numbers as fit.  Every list begins
    with a new word, so each can be read on its own.
    """
    values = values.astype(np.uint64)
    n, ends = len(values), np.cumsum(sizes)
    room = np.repeat(ends, sizes) - np.arange(n)
    selector = np.zeros(n, np.int8)
    highest, seen = values.copy(), 1  # of each run of `seen` numbers
    for number in range(len(LAYOUTS), 0, -1):
        count, bits = LAYOUTS[number - 1]
        for i in range(seen, min(count, n)):
            np.maximum(highest[:n - i], values[i:], out=highest[:n - i])
        fits = (highest < np.uint64(1 << bits)) & (room >= count)
        if not fits.any():  # nor do more and narrower numbers
            break
        selector[fits], seen = number, count
    counts = np.array([1, *(c for c, _ in LAYOUTS)])
    steps, at, starts = counts[selector].tolist(), 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    chosen = selector[first]
    place = np.arange(len(first)) + np.cumsum(chosen == 0) - (chosen == 0)
    words = np.zeros(len(first) + int((chosen == 0).sum()), np.uint64)
    for number in np.unique(chosen):
        own = np.flatnonzero(chosen == number)
        if number == 0:
            words[place[own] + 1] = values[first[own]]
            continue
        count, bits = LAYOUTS[number - 1]
        word = np.full(len(own), number, np.uint64) << np.uint64(60)
        for i in range(count):
            word |= values[first[own] + i] << np.uint64(i * bits)
        words[place[own]] = word
    return words, np.append(place, len(words))[np.searchsorted(first, np.concatenate([[0], ends]))]


def unpack(words: np.ndarray) -> np.ndarray:
    """The numbers in ``words``, in order."""
    selector = (words >> np.uint64(60)).astype(np.int8)
    plain = np.zeros(len(words), bool)  # words that follow an escape
    for at in np.flatnonzero(selector == 0).tolist():
        if not plain[at]:
            plain[at + 1] = True
    counts = np.array([0, *(c for c, _ in LAYOUTS), 0])[selector]
    counts[plain] = 1
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    out[ends[plain] - 1] = words[plain]
    for number, (count, bits) in enumerate(LAYOUTS, 1):
        own = np.flatnonzero((selector == number) & ~plain)
        mask = np.uint64((1 << bits) - 1)
        for i in range(count) if len(own) else ():
            out[ends[own] - count + i] = words[own] >> np.uint64(i * bits) & mask
    return out
