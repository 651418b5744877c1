"""Elias-Fano lists: non-decreasing numbers in about 2 + log2(largest / count) bits each, with direct access."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: One stored position for so many numbers; a lookup scans the bits in between.
SAMPLE = 256
_ONES = np.array([i.bit_count() for i in range(256)], np.uint8)


@dataclass(frozen=True)
class EliasFano:
    """``count`` numbers up to ``largest``: low bits side by side, high bits as gaps between ones."""

    count: int
    largest: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @staticmethod
    def low_bits(count: int, largest: int) -> int:
        return max(0, (largest // max(count, 1)).bit_length() - 1)

    @staticmethod
    def sizes(count: int, largest: int) -> tuple[int, int, int]:
        """Bytes of the low bits and the high bits, and the number of samples."""
        bits = EliasFano.low_bits(count, largest)
        return -(-count * bits // 8), -(-(count + (largest >> bits) + 1) // 8), -(-count // SAMPLE)

    @classmethod
    def encode(cls, values: np.ndarray, largest: int) -> EliasFano:
        values = np.asarray(values, np.int64)
        count, bits = len(values), cls.low_bits(len(values), largest)
        low = ((values[:, None] >> np.arange(bits)) & 1).astype(np.uint8)
        ones = (values >> bits) + np.arange(count)
        high = np.zeros(8 * cls.sizes(count, largest)[1], np.uint8)
        high[ones] = 1
        return cls(count, largest, np.packbits(low.ravel(), bitorder="little"), np.packbits(high, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    @classmethod
    def from_bytes(cls, count: int, largest: int, data: memoryview) -> EliasFano:
        a, b, n = cls.sizes(count, largest)
        return cls(count, largest, np.frombuffer(data, np.uint8, a), np.frombuffer(data, np.uint8, b, a), np.frombuffer(data, "<u4", n, a + b))

    def to_bytes(self) -> bytes:
        return self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    def select(self, i: int) -> int:
        """Number ``i``: find the i-th one from the nearest sample on, then add the low bits."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, within = at >> 3, at & 7
        left += int(_ONES[self.high[byte] & ((1 << within) - 1)])
        ones = np.cumsum(_ONES[self.high[byte : byte + SAMPLE]])
        while ones[-1] <= left:
            left -= int(ones[-1])
            byte += SAMPLE
            ones = np.cumsum(_ONES[self.high[byte : byte + SAMPLE]])
        k = int(np.searchsorted(ones, left, side="right"))
        left -= int(ones[k - 1]) if k else 0
        place = np.flatnonzero(np.unpackbits(self.high[byte + k : byte + k + 1], bitorder="little"))[left]
        bits = self.low_bits(self.count, self.largest)
        start = i * bits
        raw = int.from_bytes(self.low[start >> 3 : (start + bits + 7) >> 3].tobytes(), "little") >> (start & 7)
        return ((8 * (byte + k) + int(place) - i) << bits) | (raw & ((1 << bits) - 1))

    def all(self) -> np.ndarray:
        """All numbers at once."""
        bits = self.low_bits(self.count, self.largest)
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        low = np.unpackbits(self.low, bitorder="little", count=self.count * bits).reshape(self.count, bits).astype(np.int64)
        return ((ones - np.arange(self.count)) << bits) | (low << np.arange(bits)).sum(1)
