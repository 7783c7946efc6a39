"""Elias-Fano lists: sorted integers in close to the fewest possible bits.

Each value's low bits are stored as they are. Its high bits are counted in
unary: one set bit for the i-th value at position ``high + i``. ``select``
holds the position of every 256th set bit, so that reading one value looks at
a few bytes only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SELECT_STEP = 256


@dataclass(frozen=True)
class EliasFano:
    size: int
    low_width: int
    low: bytes
    high: bytes
    select: bytes

    @staticmethod
    def of(values: np.ndarray) -> EliasFano:
        """``values``: unsigned 64-bit integers in ascending order; repeats are fine."""
        values = np.asarray(values, np.uint64)
        size = len(values)
        if not size:
            return EliasFano(0, 0, b"", b"", b"")
        low_width = max(0, (int(values[-1]) // size).bit_length() - 1)
        shifts = np.arange(low_width, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(size)
        high = np.zeros(ones[-1] + 1, np.uint8)
        high[ones] = 1
        return EliasFano(
            size, low_width, low.tobytes(), np.packbits(high, bitorder="little").tobytes(),
            ones[::SELECT_STEP].astype("<u4").tobytes(),
        )

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        byte, bit = divmod(int(np.frombuffer(self.select, "<u4")[i // SELECT_STEP]), 8)
        left = i % SELECT_STEP + bin(self.high[byte] & ((1 << bit) - 1)).count("1")
        while (ones := bin(self.high[byte]).count("1")) <= left:
            left -= ones
            byte += 1
        position = 8 * byte + [k for k in range(8) if self.high[byte] >> k & 1][left]
        first = i * self.low_width
        window = int.from_bytes(self.low[first // 8 : (first + self.low_width + 7) // 8], "little")
        return (position - i) << self.low_width | (window >> first % 8) & ((1 << self.low_width) - 1)

    def all(self) -> np.ndarray:
        if not self.size:
            return np.zeros(0, np.uint64)
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        values = (ones - np.arange(self.size)).astype(np.uint64) << np.uint64(self.low_width)
        if self.low_width:
            bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.size * self.low_width, bitorder="little")
            shifts = np.arange(self.low_width, dtype=np.uint64)
            values |= (bits.reshape(self.size, -1).astype(np.uint64) << shifts).sum(axis=1, dtype=np.uint64)
        return values
