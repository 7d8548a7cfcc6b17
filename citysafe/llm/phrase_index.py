"""Find benchmark passages in training text with a positional inverted index.

The index stores, per word and document, the word's positions. To find a
phrase, its rarest word's positions give candidate starts, and a start stays
only if every other word of the phrase occurs at its offset from it. The same
search finds near phrases, whose words may each be a few places off.

Only words that the phrases use can matter, so the index may be limited to
them. That word list goes to every task; ``benchmark_hits`` therefore works
through a large benchmark in blocks of at most ``BLOCK_ITEMS`` items.

Defined results: a null text has no words; an item with fewer words than a
window is one window, an item without words is none; repeated benchmark rows
count once per ``item_id``; documents without hits are returned with zeros; an
empty table gives an empty result. Columns besides ``doc_id``, ``item_id`` and
``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysafe.llm.textblocks import SpanHasher, as_long, byte_class, byte_values, owner, split_words, text_blocks
from citysafe.session import scratch_path
from citysafe.sources.tables import read_table

WINDOW_WORDS = 13
BLOCK_ITEMS = 100_000
#: Digits, letters and everything beyond ASCII.
WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def build_index(docs: DataFrame, folder: str, terms: np.ndarray | None = None) -> DataFrame:
    """Write postings (term, doc_id, positions) under ``folder``, for all words or for the sorted hashes ``terms``.

    Each document also has one row without a term, whose ``n_words`` is its length.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = split_words(block, WORD_BYTES, byte_values(lower=True))
                text, place = owner(words.offsets), np.arange(len(words.value))
                value = words.value
                if terms is not None:
                    at = np.minimum(np.searchsorted(terms, value), max(0, len(terms) - 1))
                    known = terms[at] == value if len(terms) else np.zeros(len(value), bool)
                    text, place, value = text[known], place[known], value[known]
                order = np.lexsort((place, value, text))
                text, place, value = text[order], place[order] - words.offsets[:-1][text[order]], value[order]
                first = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (text[1:] != text[:-1]))[: len(value)])
                ends = np.append(first, len(value)).astype(np.int32)
                ids = batch.column(0)[block.first: block.last]
                yield pa.record_batch([as_long(value[first]), ids.take(pa.array(text[first])),
                                       pa.ListArray.from_arrays(pa.array(ends), pa.array(place.astype(np.int32))),
                                       pa.nulls(len(first), pa.int64())], ["term", "doc_id", "positions", "n_words"])
                yield pa.record_batch([pa.nulls(len(ids), pa.int64()), ids, pa.nulls(len(ids), pa.list_(pa.int32())),
                                       pa.array(np.diff(words.offsets))], ["term", "doc_id", "positions", "n_words"])

    rows = docs.select("doc_id", "text").mapInArrow(task, "term long, doc_id long, positions array<int>, n_words long")
    rows.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def phrases(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every window of the items: ``item_id``, a hash ``phrase``, and its words' hashes ``terms`` in order."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = split_words(block, WORD_BYTES, byte_values(lower=True))
                text, start = owner(words.offsets), np.arange(len(words.value))
                last = words.offsets[1:][text]
                keep = (start + window <= last) | (start == words.offsets[:-1][text])
                start, end, text = start[keep], np.minimum(start + window, last)[keep], text[keep]
                terms = [words.value[i:j].view(np.int64) for i, j in zip(start, end)]
                yield pa.record_batch([batch.column(0)[block.first: block.last].take(pa.array(text)),
                                       as_long(SpanHasher(words.value)(start, end)), pa.array(terms, pa.list_(pa.int64()))],
                                      ["item_id", "phrase", "terms"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        task, "item_id string, phrase long, terms array<long>")


def find_phrases(index: DataFrame, wanted: DataFrame, slop: int = 0) -> DataFrame:
    """Occurrences (phrase, doc_id, start, length) of the phrases (phrase, terms).

    With ``slop`` each word may be that many places from where the phrase has it.
    """
    postings = index.where("term is not null").select("term", "doc_id", "positions")
    counts = postings.groupBy("term").agg(F.sum(F.size("positions")).alias("n"))
    parts = (wanted.dropDuplicates(["phrase"]).select("phrase", F.size("terms").alias("length"),
                                                      F.posexplode("terms").alias("offset", "term"))
             .join(counts, "term", "left"))
    rarest = (parts.groupBy("phrase", "length")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")).alias("r"))
              .where("r.n > 0").select("phrase", "length", "r.offset", "r.term"))
    # One row per phrase; ``benchmark_hits`` bounds their number.
    starts = (postings.join(F.broadcast(rarest), "term")
              .select("phrase", "length", "doc_id", "offset", F.explode("positions").alias("position"))
              .select("phrase", "length", "doc_id", (F.col("position") - F.col("offset")).alias("start"))
              .where(F.col("start") >= -slop))
    place = F.col("start") + F.col("offset")
    there = F.array_contains("positions", place) if not slop else F.exists(
        "positions", lambda p: F.abs(p - place) <= slop)
    return (starts.join(parts.select("phrase", "offset", "term"), "phrase").join(postings, ["doc_id", "term"])
            .where(there).groupBy("phrase", "doc_id", "start", "length").count()
            .where("count = length").drop("count"))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside an item's window) and ``items``, the sorted ids of those items."""
    spark = docs.sparkSession
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    windows_path = scratch_path(spark, "phrases")
    phrases(items, window).write.parquet(windows_path)
    windows = spark.read.parquet(windows_path).withColumn("block", F.pmod(F.xxhash64("phrase"), F.lit(blocks)))
    hits, lengths = [], None
    for block in range(blocks):
        wanted = windows.where(F.col("block") == block)
        used = wanted.select(F.explode("terms").alias("term")).distinct().toPandas()["term"]
        terms = np.sort(used.to_numpy(np.int64).view(np.uint64))
        index = build_index(docs, scratch_path(spark, "postings"), terms)
        lengths = index.where("term is null").select("doc_id", "n_words") if lengths is None else lengths
        hits.append(find_phrases(index, wanted))
    path = scratch_path(spark, "phrase-hits")
    reduce(DataFrame.unionByName, hits).write.parquet(path)
    hits = spark.read.parquet(path)
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (hits.select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))
               .withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0)))
               .groupBy("doc_id").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))).alias("n_hit")))
    named = (hits.select("phrase", "doc_id").distinct().join(windows.select("phrase", "item_id").distinct(), "phrase")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (lengths.join(covered, "doc_id", "left").join(named, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated() -> Column:
    """At least a twentieth of the document's words are benchmark words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
