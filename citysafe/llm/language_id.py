"""Identify languages with hyperdimensional letter n-gram profiles.

Every letter has a random vector of plus and minus ones. A trigram's vector
binds those of its letters, each shifted by its place (an element-wise
product), and a text's vector bundles its trigrams (their sum). A language's
prototype bundles all its training texts. A text gets the language whose
prototype has the largest cosine with it.

Bundling is linear, so training only counts trigrams per language; the counts
are bounded by the number of languages times ``SYMBOLS`` cubed.

Defined results: a text that is null or has no letter gets ``und`` and score
0, as does every text when there is nothing to learn from; equal cosines go to
the first language in order; an empty table gives an empty result. Columns
besides ``doc_id``, ``text`` and ``lang`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysafe.llm.textblocks import Block, owner, text_blocks
from citysafe.llm.toxicity import held_out
from citysafe.sources.tables import read_table

SYMBOLS = 64
DIMENSIONS = 1024
UNKNOWN = "und"
_TEXTS_AT_ONCE = 256


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """Symbol of every code point: 0 for what is no letter, 1 to 26 for a to z, a shared one for other letters."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    """Per place in a trigram and symbol, its random vector shifted by the place."""
    letters = np.random.Generator(np.random.PCG64(11)).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(letters, shift, axis=1) for shift in (2, 1, 0)])


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Bind the letters of each trigram."""
    first, second, third = _letter_vectors()
    return first[trigrams // SYMBOLS**2] * second[trigrams // SYMBOLS % SYMBOLS] * third[trigrams % SYMBOLS]


def trigrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams of a block's texts, with runs of other characters as one gap, and the text of each."""
    codes = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = (block.data & 0xC0) != 0x80
    text = owner(block.offsets)[begins]
    symbol = _symbol_table()[codes].astype(np.int64)
    keep = np.append(True, (symbol[1:] > 0) | (symbol[:-1] > 0) | (text[1:] != text[:-1]))[: len(symbol)]
    symbol, text = symbol[keep], text[keep]
    # Short texts count too: each text is framed by a gap on both sides.
    starts = np.searchsorted(text, np.arange(len(block.offsets)))
    symbol, text = np.insert(symbol, np.repeat(starts[:-1], 1), 0), np.insert(text, starts[:-1], np.arange(len(starts) - 1))
    ends = np.searchsorted(text, np.arange(len(starts) - 1), "right")
    symbol, text = np.insert(symbol, ends, 0), np.insert(text, ends, np.arange(len(starts) - 1))
    grams = (symbol[:-2] * SYMBOLS + symbol[1:-1]) * SYMBOLS + symbol[2:]
    whole = (text[:-2] == text[2:]) & (grams > 0)
    return grams[whole], text[:-2][whole]


def fit(docs: DataFrame) -> dict[str, np.ndarray]:
    """Prototype of each language, of length one, from ``docs`` (text, lang) with a known language."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for block in text_blocks(batch.column(0)):
                grams, text = trigrams(block)
                names, code = np.unique(langs[block.first: block.last].astype(str), return_inverse=True)
                for i, name in enumerate(names):
                    own = np.bincount(grams[code[text] == i], minlength=SYMBOLS**3)
                    counts[name] = counts[name] + own if name in counts else own
        for name, own in counts.items():
            held = np.flatnonzero(own)
            yield pa.record_batch([pa.array([name] * len(held), pa.string()), pa.array(held), pa.array(own[held])],
                                  ["lang", "gram", "n"])

    known = docs.where("lang is not null and text is not null").select("text", "lang")
    counts = (known.mapInArrow(task, "lang string, gram long, n long").groupBy("lang", "gram")
              .agg(F.sum("n").cast("double").alias("n")).toPandas())
    prototypes = {}
    for lang, rows in counts.groupby("lang"):
        rows = rows.sort_values("gram")
        total = np.zeros(DIMENSIONS)
        for first in range(0, len(rows), 4096):
            part = rows.iloc[first: first + 4096]
            total += part["n"].to_numpy() @ trigram_vectors(part["gram"].to_numpy())
        prototypes[lang] = total / (np.linalg.norm(total) or 1)
    return prototypes


def predict(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Each ``doc_id`` with ``lang_pred`` and ``score``, the cosine with that language, at least 0."""
    names = np.array([*sorted(prototypes), UNKNOWN], object)
    matrix = np.array([prototypes[x] for x in names[:-1]], np.float32).reshape(-1, DIMENSIONS)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                grams, text = trigrams(block)
                size = block.last - block.first
                best, score = np.full(size, len(names) - 1), np.zeros(size)
                kinds, code = np.unique(grams, return_inverse=True)
                vectors = trigram_vectors(kinds)
                for first in range(0, size if len(matrix) and len(kinds) else 0, _TEXTS_AT_ONCE):
                    last = min(first + _TEXTS_AT_ONCE, size)
                    low, high = np.searchsorted(text, [first, last])
                    counts = np.bincount((text[low:high] - first) * len(kinds) + code[low:high],
                                         minlength=(last - first) * len(kinds)).reshape(last - first, -1)
                    bundle = counts.astype(np.float32) @ vectors
                    length = np.linalg.norm(bundle, axis=1)
                    cosine = (bundle @ matrix.T) / np.maximum(length, 1e-9)[:, None]
                    lettered = length > 0
                    best[first:last][lettered] = cosine.argmax(1)[lettered]
                    score[first:last][lettered] = np.clip(cosine.max(1), 0, 1)[lettered]
                yield pa.record_batch([batch.column(0)[block.first: block.last], pa.array(names[best].tolist(), pa.string()),
                                       pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(task, "doc_id long, lang_pred string, score double")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from prototypes that never saw a fifth of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = predict(docs, fit(docs.where(~held_out(5, 0))))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
