"""Rising sequences of whole numbers in near-minimal space (Elias-Fano coding)."""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QqB7x")  # count, smallest value, low bits per value
_BLOCK = 64  # bytes of the upper part for each entry of the select index


def _padded(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)


class EliasFano:
    """A non-falling sequence of longs, read in place from its encoded bytes.

    The low bits of each value are stored as they are. The rest, which rises slowly, is a
    bit string in which value i sets bit (rest + i). A count of the set bits before every
    64 bytes finds the i-th one without a table of offsets. About 2 + log2(range / count)
    bits a value, and the counts.
    """

    def __init__(self, data: bytes | memoryview, at: int = 0):
        self.count, self.first, self._low_bits = _HEADER.unpack_from(data, at)
        at += _HEADER.size
        low = (self.count * self._low_bits + 7) // 8
        self._low = np.frombuffer(data, np.uint8, low, at)
        at += low + -low % 8
        size, = struct.unpack_from("<Q", data, at)
        self._high = np.frombuffer(data, np.uint8, size, at + 8)
        at += 8 + size + -size % 8
        blocks = -(-size // _BLOCK)
        self._before = np.frombuffer(data, "<u4", blocks, at)
        self.end = at + 4 * blocks + -4 * blocks % 8

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, dtype=np.int64)
        first = int(values[0]) if len(values) else 0
        rest = values.view(np.uint64) - np.uint64(first % 2 ** 64)
        span = int(rest[-1]) if len(values) else 0
        low_bits = max(0, (span // max(1, len(values))).bit_length() - 1)
        low = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        places = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        high = np.zeros((int(places[-1]) + 1 if len(values) else 0), dtype=np.uint8)
        high[places] = 1
        high = np.packbits(high, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(high), np.arange(0, len(high), _BLOCK), dtype=np.uint32) if len(high) else high
        before = (np.cumsum(ones) - ones).astype("<u4")
        return (_HEADER.pack(len(values), first, low_bits)
                + _padded(np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes())
                + struct.pack("<Q", len(high)) + _padded(high.tobytes()) + _padded(before.tobytes()))

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        """The i-th value, from one 64-byte block and a few low bits."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self._before, i, side="right")) - 1
        bits = np.unpackbits(self._high[block * _BLOCK:(block + 1) * _BLOCK], bitorder="little")
        place = block * _BLOCK * 8 + int(np.flatnonzero(bits)[i - int(self._before[block])])
        bit = i * self._low_bits
        low = int.from_bytes(self._low[bit // 8:(bit + self._low_bits + 7) // 8].tobytes(), "little")
        low = low >> bit % 8 & (1 << self._low_bits) - 1
        return self.first + ((place - i) << self._low_bits | low)

    def values(self) -> np.ndarray:
        """All values at once."""
        places = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        low = np.unpackbits(self._low, count=self.count * self._low_bits, bitorder="little")
        low = low.reshape(self.count, self._low_bits).astype(np.uint64) << np.arange(self._low_bits, dtype=np.uint64)
        rest = (places - np.arange(self.count)).astype(np.uint64) << np.uint64(self._low_bits)
        return ((rest | low.sum(axis=1, dtype=np.uint64)) + np.uint64(self.first % 2 ** 64)).view(np.int64)
