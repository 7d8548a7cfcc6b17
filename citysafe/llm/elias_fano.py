"""Elias-Fano coding of a non-decreasing sequence of whole numbers.

Each value is split: its low bits are stored as they are, its high part in
unary, in one shared bit string. n values up to u take about
n * (2 + log2(u / n)) bits. Every 512th set bit has a sampled position, so
``select`` reads a short stretch of bits to find any value.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQB")
SAMPLE = 512


class EliasFano:
    def __init__(self, size: int, universe: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.size, self.universe, self.low_bits = size, universe, low_bits
        self._low, self._high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self._samples = np.frombuffer(samples, "<u4")

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        size, universe = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (universe // max(1, size)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(size)
        high = np.zeros(int(ones[-1]) + 1 if size else 0, np.uint8)
        high[ones] = 1
        return cls(size, universe, low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def __getitem__(self, i: int) -> int:
        """Select: the i-th value, without decoding the others."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        at = int(self._samples[i // SAMPLE])
        left = i % SAMPLE
        byte = at // 8
        bits = np.flatnonzero(np.unpackbits(self._high[byte: byte + 1], bitorder="little")) + byte * 8
        bits = bits[bits >= at]
        while left >= len(bits):
            left -= len(bits)
            byte += 1
            bits = np.flatnonzero(np.unpackbits(self._high[byte: byte + 1], bitorder="little")) + byte * 8
        start = i * self.low_bits
        word = int.from_bytes(self._low[start // 8: (start + self.low_bits) // 8 + 1].tobytes(), "little")
        return ((int(bits[left]) - i) << self.low_bits) | ((word >> start % 8) & ((1 << self.low_bits) - 1))

    def values(self) -> np.ndarray:
        """All values in order."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.size]
        low = np.unpackbits(self._low, bitorder="little")[: self.size * self.low_bits].reshape(self.size, self.low_bits)
        return ((ones - np.arange(self.size)) << self.low_bits) | (low.astype(np.int64) << np.arange(self.low_bits)).sum(1)

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.size, self.universe, self.low_bits) + b"".join(
            struct.pack("<Q", x.nbytes) + x.tobytes() for x in (self._low, self._high, self._samples))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        size, universe, low_bits = _HEAD.unpack_from(data)
        parts, at = [], _HEAD.size
        for _ in range(3):
            (length,) = struct.unpack_from("<Q", data, at)
            parts.append(data[at + 8: at + 8 + length])
            at += 8 + length
        return cls(size, universe, low_bits, *parts)
