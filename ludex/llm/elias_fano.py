"""Elias-Fano coding: sorted integers in near-minimal space, each readable on its own."""

from __future__ import annotations

import struct

import numpy as np

BLOCK_BITS = 512
"""Bits of the upper part per entry of the directory that select uses."""

HEADER = struct.Struct("<qQBxxxxxxxQ")


class EliasFano:
    """A non-decreasing sequence of n integers.

    The low bits of each are stored as they are. The rest is unary: the i-th value with upper part u sets bit
    u + i. ``ones`` counts the set bits before each block, so that the i-th set bit is found without a scan.
    """

    def __init__(self, first: int, n: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.first, self.n, self.low_bits, self.low, self.high = first, n, low_bits, low, high
        per_block = np.bitwise_count(high.reshape(-1, BLOCK_BITS // 8)).sum(axis=1, dtype=np.int64)
        self.ones = np.cumsum(per_block) - per_block

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        first = int(values[0]) if n else 0
        offsets = values.astype(np.uint64) - np.uint64(first & (1 << 64) - 1)  # wraps as two's complement does
        low_bits = max(0, (int(offsets[-1]) // n).bit_length() - 1) if n else 0
        bits = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((offsets[:, None] >> bits & np.uint64(1)).astype(np.uint8))
        places = (offsets >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        blocks = int(places[-1]) // BLOCK_BITS + 1 if n else 0
        marks = np.zeros(blocks * BLOCK_BITS, np.uint8)
        marks[places] = 1
        return cls(first, n, low_bits, low, np.packbits(marks))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The values at these ranks, from 0."""
        values = np.empty(len(ranks), np.int64)
        for at in range(0, len(ranks), 4096):
            i = ranks[at : at + 4096].astype(np.int64)
            block = np.searchsorted(self.ones, i, side="right") - 1
            bits = np.unpackbits(self.high.reshape(-1, BLOCK_BITS // 8)[block], axis=1)
            place = (np.cumsum(bits, axis=1, dtype=np.int32) > (i - self.ones[block])[:, None]).argmax(axis=1)
            upper = (block * BLOCK_BITS + place - i).astype(np.uint64) << np.uint64(self.low_bits)
            bit = i[:, None] * self.low_bits + np.arange(self.low_bits)
            low = (self.low[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(np.uint64)
            offset = upper + (low << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
            values[at : at + 4096] = (offset + np.uint64(self.first & (1 << 64) - 1)).view(np.int64)
        return values

    def to_bytes(self) -> bytes:
        return HEADER.pack(self.first, self.n, self.low_bits, len(self.high)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_buffer(cls, data: memoryview) -> tuple[EliasFano, memoryview]:
        """The sequence at the start of the data, and what follows it."""
        first, n, low_bits, high_bytes = HEADER.unpack_from(data)
        low_end = HEADER.size + -(-n * low_bits // 8)
        low = np.frombuffer(data[HEADER.size : low_end], np.uint8)
        high = np.frombuffer(data[low_end : low_end + high_bytes], np.uint8)
        return cls(first, n, low_bits, low, high), data[low_end + high_bytes :]
