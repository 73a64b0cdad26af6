"""Vectorised word hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SLAB = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: Bytes that belong to words: ASCII letters and digits, and every byte of a non-ASCII character.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: The same where only white space ends a word.
UNSPACED = np.ones(256, bool)
UNSPACED[[*range(9, 14), 32]] = False

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for ``n`` positions."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(max(n, SLAB + 4096), base & _MASK, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def _slab_hashes(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of each word of a byte array."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data.astype(np.uint64) * up[:-1], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_words(texts: Sequence[str | None], in_word: np.ndarray = _IN_WORD, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts``, in order, and the offset of each text's first word.

    A word is a longest run of bytes that ``in_word`` marks, by default letters and digits;
    case does not count unless ``fold_case`` is off.  The
    offsets have one more entry than there are texts; a missing text has no words.
    The texts go through in slabs cut between words, so that memory does not
    depend on the length of a text.
    """
    raw = [(t.lower() if fold_case else t).encode("utf-8", "replace") if t else b"" for t in texts]
    begins = np.cumsum([0, *(len(r) + 1 for r in raw)])
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + SLAB, len(data))
        while end < len(data) and in_word[data[end - 1]]:
            end += 1
        s, h = _slab_hashes(data[at:end], in_word)
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(raw) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


class RunHashes:
    """Hashes of any runs of words, each in constant time, from sums over the words before."""

    def __init__(self, words: np.ndarray):
        up, self.down = _power_tables(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the runs from ``starts`` up to ``ends``, as signed numbers."""
        sums = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return mix(sums + (ends - starts).astype(np.uint64)).view(np.int64)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words, sorted; a shorter text is one shingle."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for j in range(width):
        total = total * np.uint64(_BASE) + words[j : len(words) - width + 1 + j]
    return np.unique(mix(total))
