"""Ids of words, looked up for whole batches of text; every word is encoded once per Python worker."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from voxtally.llm.textbytes import run_hashes


_COMPARED = 1 << 20  # bytes of words compared at once, which bounds memory


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all runs that begin at ``starts``, one run after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def _words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw = data.tobytes()
    return [raw[s:e] for s, e in zip(starts.tolist(), ends.tolist())]


class Lexicon:
    """A growing table of encoded words, found by the 64-bit hash of their bytes and then compared with them.

    ``encode`` turns a list of new words into their id lists.  The table is
    emptied when it holds ``limit`` words or ``max_bytes`` of them, which
    bounds its memory and changes no result.  Of different words with one
    hash, the first is kept and the others are encoded wherever they stand.
    """

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]], limit: int = 2_000_000,
                 max_bytes: int = 64 << 20):
        self.encode, self.limit, self.max_bytes = encode, limit, max_bytes
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # in order of hash; all else in order of arrival
        self.starts, self.sizes, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.word_starts, self.lengths, self.letters = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint8)

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        return np.append(self.hashes, 0)[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)

    def _add(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        words = _words(data, starts, ends)
        encoded = self.encode(words)
        sizes, lengths = np.fromiter(map(len, encoded), np.int32, len(encoded)), ends - starts
        place = np.searchsorted(self.hashes, hashes)
        self.rows = np.insert(self.rows, place, len(self.rows) + np.arange(len(hashes)))
        self.hashes = np.insert(self.hashes, place, hashes)
        self.starts = np.concatenate([self.starts, (len(self.ids) + np.cumsum(sizes) - sizes).astype(np.int32)])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.word_starts = np.concatenate([self.word_starts, len(self.letters) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.int32, int(sizes.sum()))])
        self.letters = np.concatenate([self.letters, np.frombuffer(b"".join(words), np.uint8)])

    def _others(self, at: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Numbers of the words that aren't the ones in the table at ``at``."""
        lengths = ends - starts
        other = self.lengths[at] != lengths
        same = np.flatnonzero(~other)
        parts = np.cumsum(lengths[same]) // _COMPARED
        for part in np.split(same, np.flatnonzero(np.diff(parts)) + 1):
            sizes = lengths[part]
            differs = self.letters[_spread(self.word_starts[at[part]], sizes)] != data[_spread(starts[part], sizes)]
            if differs.any():
                other[np.repeat(part, sizes)[differs]] = True
        return np.flatnonzero(other)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of the words ``data[start:end]`` in order, number of ids of each)."""
        hashes, first, which = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~self._known(hashes)
        if len(self.hashes) and (len(self.hashes) + new.sum() > self.limit or len(self.letters) > self.max_bytes):
            self._clear()
            new[:] = True
        if new.any():
            self._add(hashes[new], data, starts[first[new]], ends[first[new]])
        at = self.rows[np.searchsorted(self.hashes, hashes)][which]
        places, sizes, ids = self.starts[at], self.sizes[at], self.ids
        others = self._others(at, data, starts, ends)
        if len(others):
            encoded = self.encode(_words(data, starts[others], ends[others]))
            sizes[others] = own = np.fromiter(map(len, encoded), np.int32, len(encoded))
            places[others] = len(ids) + np.cumsum(own) - own
            ids = np.concatenate([ids, np.fromiter(chain.from_iterable(encoded), np.int32, int(own.sum()))])
        return ids[_spread(places, sizes)], sizes
