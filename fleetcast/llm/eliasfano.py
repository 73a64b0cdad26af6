"""Elias-Fano coding of non-decreasing integers, such as document ends in a token array.

Each value is split into ``low_bits`` low bits, stored packed, and a high part,
stored in unary: value ``i`` with high part ``h`` sets bit ``h + i``.  That takes at
most ``2 + log2(largest / count)`` bits a value.  A count of set bits per block lets
:meth:`EliasFano.select` find any value without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QQB")  # number of values, largest value, low bits
_BLOCK = 64  #: bytes of the unary part for which set bits are counted together


class EliasFano:
    """Read access to an encoded sequence."""

    def __init__(self, data: bytes):
        self.count, self.largest, self.low_bits = _HEADER.unpack_from(data)
        low = -(-self.count * self.low_bits // 8)
        raw = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        self._low, self._high = raw[:low], raw[low:]
        blocks = np.add.reduceat(np.bitwise_count(self._high).astype(np.int64), np.arange(0, len(self._high), _BLOCK)) if len(self._high) else []
        self._before = np.concatenate([[0], np.cumsum(blocks)]).astype(np.int64)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Bytes for non-decreasing, non-negative ``values``."""
        values = np.asarray(values, np.uint64)
        n, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // n).bit_length() - 1) if n else 0
        low = ((values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        high = np.zeros((largest >> low_bits) + n, np.uint8) if n else np.zeros(0, np.uint8)
        high[((values >> np.uint64(low_bits)) + np.arange(n, dtype=np.uint64)).astype(np.int64)] = 1
        packed = [np.packbits(x.ravel(), bitorder="little").tobytes() for x in (low, high)]
        return _HEADER.pack(n, largest, low_bits) + b"".join(packed)

    def select(self, i: int) -> int:
        """Value number ``i``, from 0."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self._before, i, side="right")) - 1
        bits = np.unpackbits(self._high[block * _BLOCK : (block + 1) * _BLOCK], bitorder="little")
        place = block * _BLOCK * 8 + int(np.flatnonzero(bits)[i - self._before[block]])
        first = i * self.low_bits
        window = int.from_bytes(self._low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return (place - i) << self.low_bits | (window >> first % 8) & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All values."""
        places = np.flatnonzero(np.unpackbits(self._high, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self._low, bitorder="little")[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        return (places << self.low_bits) + bits @ (1 << np.arange(self.low_bits, dtype=np.int64))
