"""Elias-Fano coding of an ascending integer sequence, with random access.

Each value's low bits are stored as they are and its high part in unary, which takes about
two bits per value beyond the low ones. ``select`` finds single values through the number of
set bits before each byte block, without expanding the sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes of the unary part between two stored counts.
BLOCK = 64


@dataclass(frozen=True)
class EliasFano:
    """A coded sequence; ``low`` and ``high`` are packed bits."""

    count: int
    low_bits: int
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Code non-negative integers in ascending order; repeats are fine."""
        count = len(values)
        if not count:
            return cls(0, 0, b"", b"")
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros(int(values[-1] >> low_bits) + count, bool)
        high[(values >> low_bits) + np.arange(count)] = True
        return cls(count, low_bits, np.packbits(low.astype(bool)).tobytes(), np.packbits(high).tobytes())

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The values at the given ranks, counted from 0."""
        high = np.frombuffer(self.high, np.uint8)
        per_block = np.add.reduceat(np.bitwise_count(high).astype(np.int64), np.arange(0, len(high), BLOCK))
        through = np.cumsum(per_block)
        low = np.frombuffer(self.low, np.uint8)
        out = np.empty(len(ranks), np.int64)
        blocks = np.searchsorted(through, ranks, "right")
        for block in np.unique(blocks):
            mine = np.flatnonzero(blocks == block)
            ones = np.flatnonzero(np.unpackbits(high[block * BLOCK : (block + 1) * BLOCK]))
            position = ones[ranks[mine] - (through[block] - per_block[block])] + 8 * BLOCK * block
            out[mine] = (position - ranks[mine]) << self.low_bits
        bits = np.asarray(ranks)[:, None] * self.low_bits + np.arange(self.low_bits)
        out |= (((low[bits >> 3] >> (7 - (bits & 7))) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(1)
        return out
