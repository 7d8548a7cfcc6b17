"""Numpy views of text columns inside Arrow tasks.

Texts of a batch are handled as one UTF-8 byte array with document offsets,
in blocks of bounded size, so that word splitting and hashing are a few
array operations instead of a loop over words. A text longer than a block
gets a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = (1 << 20) - 1  # so that a prefix sum over a block has 2**20 entries
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@dataclass
class Block:
    """Rows ``first`` to ``last`` (exclusive) of a batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string or binary column into blocks; a null text is empty."""
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    width = np.int64 if large else np.int32
    offsets = np.frombuffer(offsets, width)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    if column.null_count:
        lengths = np.where(np.asarray(column.is_valid()), np.diff(offsets), 0)
        if (lengths != np.diff(offsets)).any():  # a null that still owns bytes
            yield from text_blocks(column.fill_null(""), block_bytes)
            return
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table of the bytes inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low: high + 1] = True
    return table


#: Everything but the space and the control characters tab to carriage return.
NON_BLANK = ~byte_class((0x20, 0x20), (0x09, 0x0D))


def byte_values(lower: bool = False) -> np.ndarray:
    """A fixed random 64-bit value per byte; with ``lower``, A-Z share those of a-z."""
    values = np.random.Generator(np.random.PCG64(20240917)).integers(1, 2**63, 256, np.uint64)
    values = values * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any spans of a sequence of 64-bit values, from one prefix sum."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(16, len(values).bit_length())
        self._power, self._inverse = _powers(size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._power[: len(values)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


@dataclass
class Words:
    """Words of a block: byte span, hash, and the index of each text's first word (one more entry than texts)."""

    start: np.ndarray
    end: np.ndarray
    value: np.ndarray
    offsets: np.ndarray


def split_words(block: Block, in_word: np.ndarray, values: np.ndarray) -> Words:
    """Maximal runs of ``in_word`` bytes; runs never cross texts."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = in_word[block.data]
    cut = np.zeros(len(block.data) + 1, bool)
    cut[block.offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    value = SpanHasher(values[block.data])(start, end) if len(start) else np.zeros(0, np.uint64)
    return Words(start, end, value, np.searchsorted(start, block.offsets))


def owner(offsets: np.ndarray) -> np.ndarray:
    """For each element of a block, the text that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting is several times faster here than the hash table of ``numpy.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of an array of integers from 0, and each element's place among them."""
    bits = len(values).bit_length()
    if not len(values) or int(values.max()) >> (63 - bits):
        return np.unique(values, return_inverse=True)
    # A value and its position share one number, which sorts faster than positions by value.
    both = np.sort(values << bits | np.arange(len(values)))
    values, position = both >> bits, both & ((1 << bits) - 1)
    new = np.append(True, values[1:] != values[:-1])
    place = np.empty(len(values), np.int64)
    place[position] = np.cumsum(new) - 1
    return values[new], place


@dataclass
class Runs:
    """Consecutive windows that share an anchor: text, first and last window start, anchor and context hashes."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    context: np.ndarray


def window_runs(values: np.ndarray, offsets: np.ndarray, window: int, seed: int) -> Runs:
    """Winnow a sequence: group its windows by their least-hashed seed.

    ``values`` holds the units (bytes or words) of all texts of a block. Each
    window of ``window`` units picks the seed of ``seed`` units with the least
    hash in it, the first of equals, so equal windows pick the same seed
    wherever they occur. ``anchor`` is the seed's hash. ``context`` hashes all
    units that the run's windows cover and the place of the seed in them:
    runs with equal contexts hold the same windows.
    """
    n = len(values)
    text = owner(offsets)
    start = np.arange(max(0, n - window + 1))
    start = start[start + window <= offsets[1:][text[: len(start)]]]
    if not len(start):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    spans = SpanHasher(values)
    begin = np.arange(n - seed + 1)
    hashes = spans(begin, begin + seed)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | begin.astype(np.uint64)
    span, wanted = 1, window - seed + 1
    while span < wanted:  # least[i] covers the seeds i to i + span - 1
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    seed_at = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(seed_at, prepend=-1) != 0)
    first, last = start[new], start[np.append(new[1:], len(start)) - 1]
    at = seed_at[new]
    context = spans(first, last + window) ^ mix((at - first).astype(np.uint64) + np.uint64(1))
    return Runs(text[first], first, last, hashes[at], context)


def spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the inclusive spans, with the index of each one's span."""
    length = last - first + 1
    which = np.repeat(np.arange(len(first)), length)
    return np.arange(len(which)) - np.repeat(np.cumsum(length) - length, length) + first[which], which


def as_long(x: np.ndarray) -> pa.Array:
    """Unsigned hashes as Spark's signed long."""
    return pa.array(x.view(np.int64))
