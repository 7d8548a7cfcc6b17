"""Encode texts by their distinct parts.

Space-separated parts repeat a lot. A task numbers the distinct ones, encodes
each once and puts texts together from the results. This is right for every
tokenizer whose pieces never reach across a space that a non-blank follows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Contractions, words and numbers with an optional leading space, other symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 4 << 20  # text that a task encodes at once; a longer text is encoded by itself
_CUT = re.compile(r" (?=\S)")
_BLANK_RUN = re.compile(r" (?:\s|\Z)")


def take(values: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Concatenate ``values[offsets[i]:offsets[i + 1]]`` for each i of ``which``."""
    length = np.diff(offsets)[which]
    before = np.cumsum(length) - length
    return values[np.arange(length.sum()) + np.repeat(offsets[which] - before, length)]


def text_slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices that hold about ``SLICE_BYTES`` of text each."""
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
        ends = np.cumsum(lengths)
        first = 0
        while first < batch.num_rows:
            limit = ends[first] - lengths[first] + SLICE_BYTES
            last = max(first + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def binary_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary value per span of ``ids``."""
    places = (offsets * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(places), pa.py_buffer(ids)])


class _Numbers(dict):
    """Numbers strings as they are first looked up; ``names`` lists what they stand for."""

    def __init__(self, names: list[str], lead: str = ""):
        super().__init__()
        self._names, self._lead = names, lead

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self._names)
        self._names.append(self._lead + part)
        return number


class _Known:
    """Ids of distinct strings, each encoded when it is first asked for; forgotten beyond ``most`` strings."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], leads: tuple[str, ...], most: int):
        self._encode, self._leads, self._most = encode, leads, most
        self._forget()

    def _forget(self) -> None:
        self._names: list[str] = []
        self._numbers = [_Numbers(self._names, lead) for lead in self._leads]
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def numbers(self) -> list[_Numbers]:
        """One table per lead, from a string without the lead to its number; valid until the next call."""
        if len(self._names) > self._most:
            self._forget()
        return self._numbers

    def encode(self, numbers: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered strings in a row, and the number of ids before each, with the total."""
        new = self._names[len(self._offsets) - 1:]
        if new:
            ids, counts = self._encode(new)
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
            self._offsets = np.concatenate([self._offsets, self._offsets[-1] + np.cumsum(counts)])
        which = np.array(numbers, np.int64)
        return take(self._ids, self._offsets, which), np.append(0, np.cumsum(np.diff(self._offsets)[which]))


class PartIndex:
    """Encodes texts by their distinct parts, and these by their distinct pieces.

    ``encode_pieces`` gives the ids of all pieces in a row and the number of ids
    of each, and ``split`` the pieces of a part. ``lead`` is what a part after
    the first keeps of the space before it. Memory is bounded by the number of
    strings that are kept.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 split: Callable[[str], list[str]], lead: str = " ",
                 most_parts: int = 500_000, most_pieces: int = 900_000):
        self._split = split
        self._pieces = _Known(encode_pieces, ("",), most_pieces)
        self._parts = _Known(self._encode_parts, ("", lead), most_parts)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        number, codes, ends = self._pieces.numbers()[0], [], [0]
        for part in parts:
            codes.extend(map(number.__getitem__, self._split(part)))
            ends.append(len(codes))
        ids, before = self._pieces.encode(codes)
        return ids, np.diff(before[ends])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each begins, with the end; a null text has none."""
        (first, later), codes, ends = self._parts.numbers(), [], [0]
        for text in texts:
            if text:
                parts = _CUT.split(text) if _BLANK_RUN.search(text) else text.split(" ")
                codes.append(first[parts[0]])
                codes.extend(map(later.__getitem__, islice(parts, 1, None)))
            ends.append(len(codes))
        ids, before = self._parts.encode(codes)
        return ids, before[ends]
