"""Elias-Fano coding of an ascending sequence of integers.

Of every value the lower bits are stored as they are; the upper parts are
stored in unary, a set bit for each value after a clear bit for each step up.
A sequence of n values up to u takes about ``2 + log2(u / n)`` bits a value, and
a single value is found by selecting its set bit.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QBxxxxxxx")  # values, lower bits of each
SELECT_STEP = 256                     # every so many set bits, a sample of their place


def encode(values: np.ndarray) -> bytes:
    """Code of non-negative 64-bit values in ascending order; repeats are allowed."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    if not n:
        return HEADER.pack(0, 0)
    low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
    high = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    unary = np.zeros(int(high[-1]) + 1, np.uint8)
    unary[high] = 1
    shifts = np.arange(low_bits, dtype=np.uint64)
    low = ((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    return HEADER.pack(n, low_bits) + np.packbits(low, bitorder="little").tobytes() + np.packbits(unary, bitorder="little").tobytes()


class Offsets:
    """Reads a code; ``offsets[i]`` is the i-th value, ``all()`` all of them."""

    def __init__(self, code: bytes):
        self.n, self.low_bits = HEADER.unpack_from(code)
        split = HEADER.size + (self.n * self.low_bits + 7) // 8
        self.low = np.frombuffer(code[HEADER.size:split], np.uint8)
        self.high = np.frombuffer(code[split:], np.uint8)
        counts = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        # Byte that holds each sampled set bit; a search starts from the sample before it.
        self.samples = np.searchsorted(counts, np.arange(0, self.n, SELECT_STEP), side="right")
        self.before = counts[self.samples] - np.bitwise_count(self.high[self.samples])

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        byte, seen = int(self.samples[i // SELECT_STEP]), int(self.before[i // SELECT_STEP])
        while seen + (count := int(self.high[byte]).bit_count()) <= i:
            seen, byte = seen + count, byte + 1
        bit = [k for k in range(8) if self.high[byte] >> k & 1][i - seen]
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        held = int.from_bytes(self.low[first // 8:(last + 7) // 8].tobytes(), "little") >> first % 8
        return (byte * 8 + bit - i << self.low_bits) | held & (1 << self.low_bits) - 1

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        return (high << self.low_bits) + bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
