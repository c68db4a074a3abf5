"""Vectorised view of a list of texts: words, lines and their hashes as numpy arrays.

Words are runs of bytes other than ASCII white space. All texts of a slice lie
in one byte array, so no Python code runs per word.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # any odd number works: it needs an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``n``."""
    if len(_powers[0]) < n:
        for k, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that sums of them do not cancel out."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where the key occurs at least twice."""
    found = np.zeros(len(keys), bool)
    if len(keys) > 1:
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        found[order[1:][same]] = True
        found[order[:-1][same]] = True
    return found


class Texts:
    """Positions and hashes of the words and lines of several texts."""

    def __init__(self, texts: list[bytes]):
        self.n = len(texts)
        self.buf = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.lengths = np.fromiter(map(len, texts), np.int64, self.n)
        self.ends = np.cumsum(self.lengths + 1)  # just past the line feed that closes each text
        space = _SPACE[self.buf]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        self.word_start, self.word_end = edge[0::2], edge[1::2]
        self.word_doc = np.searchsorted(self.ends, self.word_start, "right")
        self.n_words = np.bincount(self.word_doc, minlength=self.n)
        self._space = space

    @cached_property
    def chars(self) -> np.ndarray:
        """Characters before each byte position (continuation bytes do not count)."""
        return np.concatenate([[0], np.cumsum((self.buf & 0xC0) != 0x80)])

    @cached_property
    def _prefix(self) -> np.ndarray:
        terms = (self.buf.astype(np.uint64) + np.uint64(1)) * _tables(len(self.buf))[0][: len(self.buf)]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each range, from differences of one prefix sum."""
        if not len(start):
            return np.zeros(0, np.uint64)
        return mixed((self._prefix[end] - self._prefix[start]) * _tables(len(self.buf) + 1)[1][start])

    @cached_property
    def word_hash(self) -> np.ndarray:
        return self.hashes(self.word_start, self.word_end)

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.chars[self.word_end] - self.chars[self.word_start]

    def per_text(self, doc: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum of the weights (or count) by text, as whole numbers."""
        return np.bincount(doc, weights, self.n).astype(np.int64)

    def count_bytes(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged in a table of 256 entries."""
        total = np.concatenate([[0], np.cumsum(flags[self.buf])])
        return total[self.ends - 1] - total[self.ends - 1 - self.lengths]

    def in_repeated_windows(self, n: int) -> np.ndarray:
        """True for each word inside an ``n``-word window that its text has at least twice."""
        m = len(self.word_hash) - n + 1
        covered = np.zeros(max(m + n, 1), np.int64)
        if m > 0:
            key = mixed(self.word_doc[:m].astype(np.uint64) + np.uint64(1))
            for i in range(n):
                key = mixed(key + self.word_hash[i:i + m])
            own = np.flatnonzero(self.word_doc[:m] == self.word_doc[n - 1:])
            at = own[repeated(key[own])]
            covered[at] += 1
            covered[at + n] -= 1
        return np.cumsum(covered)[: len(self.word_hash)] > 0

    @cached_property
    def repeated_lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, start and end of each line with a word that equals an earlier line of its text."""
        end = np.flatnonzero(self.buf == 10)
        start = np.concatenate([[0], end[:-1] + 1]) if len(end) else end
        filled = np.searchsorted(self.word_start, end) > np.searchsorted(self.word_start, start)
        start, end = start[filled], end[filled]
        doc = np.searchsorted(self.ends, start, "right")
        key = mixed(self.hashes(start, end) + mixed(doc.astype(np.uint64) + np.uint64(1)))
        order = np.argsort(key, kind="stable")
        later = np.sort(order[1:][np.diff(key[order]) == 0])
        return doc[later], start[later], end[later]
