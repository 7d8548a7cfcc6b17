"""Join documents whose word shingles overlap (Jaccard) with parity sketches.

A document's shingles are XOR-hashed into a bit sketch: each shingle flips
one bit of one part. Two sets that differ in d shingles differ in at most d
bits, so in at most d parts (the Hamming distance bounds the symmetric
difference from below). The similarity threshold and the set size bound d, so
with more parts than that, similar sets share a whole part. A part's bits are
many and mostly zero; it is kept as the XOR of 64-bit hashes of its set bits.

Per size band the number of parts is fixed. A document looks itself up under
only as many parts as can differ, plus one, preferring those with the most
shingles; because all documents prefer in the same order, similar ones still
meet. Every pair that meets is verified on its texts, so results are exact.

Equal sets collapse to one representative first. Where many documents meet in
one part, they are compared with the smallest of them, and then only pairs
across groups that are still apart are compared, never all pairs of a group.
Of those, pairs whose whole sketches differ in too many bits are dropped before
any text is fetched.

Defined results: a null text or one without words has no shingles and links
with nothing; a text with fewer words than a shingle is one shingle. Columns
besides ``doc_id`` and ``text`` are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysafe.llm.textblocks import NON_BLANK, Block, SpanHasher, as_long, byte_values, mix, owner, split_words, text_blocks
from citysafe.operators.components import connected_components
from citysafe.session import scratch_path
from citysafe.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SKETCH_WORDS = 8  # 64-bit words of a whole-set sketch; sets beyond some 1,300 shingles are rarely told apart by it


def shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block's texts, sorted within each text, and each text's first one."""
    found = split_words(block, NON_BLANK, byte_values(lower=True))
    text = owner(found.offsets)
    start = np.arange(len(found.value))
    last = found.offsets[1:][text]
    keep = (start + words <= last) | (start == found.offsets[:-1][text])
    start, text = start[keep], text[keep]
    value = SpanHasher(found.value)(start, np.minimum(start + words, last[keep]))
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.append(True, (value[1:] != value[:-1]) | (text[1:] != text[:-1]))[: len(value)]
    return value[new], np.searchsorted(text[new], np.arange(len(block.offsets)))


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The sketch parts under which a set is looked up, as hashes that include the size band and the part's number."""
    size = len(shingles)
    differ = (100 - percent) * size // percent  # most shingles by which a similar set can differ
    if not differ:
        return np.zeros(0, np.uint64)  # only equal sets are similar, and those have met
    band = size.bit_length() - 1
    # The largest partners of the band's smallest sets may lie in the next band.
    bands = [band, band + 1] if 100 * size >= percent << (band + 1) else [band]
    keys = []
    for band in bands:
        largest = (2 << band) - 1
        parts = ((100 - percent) * largest // percent + 1) * 5 // 4 + 1
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # rises with the sorted shingles
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        bits = np.bitwise_xor.reduceat(mix(shingles), first)
        filled = np.diff(np.append(first, size))
        name = mix(part[first] + np.uint64((band + 1) << 32))
        key = mix(bits ^ name)
        best = np.lexsort((key, -filled))[: differ + 1]
        keys.append(key[best])
        if len(best) <= differ:  # too few parts hold anything: the empty ones follow in the common order
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[first])
            keys.append(np.sort(mix(mix(empty + np.uint64((band + 1) << 32))))[: differ + 1 - len(best)])
    return np.concatenate(keys)


def parity_sketch(mixed: np.ndarray) -> np.ndarray:
    """``SKETCH_WORDS`` integers in which each shingle, given by its mixed hash, flips one bit."""
    bit = ((mixed >> np.uint64(32)) * np.uint64(64 * SKETCH_WORDS)) >> np.uint64(32)
    flips = np.bincount(bit.astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _may_be_similar(percent: int) -> Column:
    """Whether sets of ``n_x`` and ``n_y`` shingles can be similar, given that they differ in no fewer shingles than bits."""
    bits = sum(F.bit_count(F.col("bits_x")[i].bitwiseXOR(F.col("bits_y")[i])) for i in range(SKETCH_WORDS))
    return bits * (100 + percent) <= (F.col("n_x") + F.col("n_y")) * (100 - percent)


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, a hash of the set, its whole sketch, and its part keys.

    Of equal sets in a task only the first document carries keys. A key that
    several of the task's documents share is listed in ``shared`` for all but
    the first of them; those need not meet other tasks' documents to know
    that the key is shared.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            sizes, marks, bits, keys, seen = [], [], [], [], set()
            for block in text_blocks(batch.column(1)):
                shingles, offsets = shingle_sets(block, words)
                mixed = mix(shingles)
                total = np.append(np.uint64(0), np.cumsum(mixed, dtype=np.uint64))
                sums = total[offsets[1:]] - total[offsets[:-1]]
                for low, high, total_hash in zip(offsets[:-1], offsets[1:], sums.tolist()):
                    mark = (int(high - low), total_hash)
                    sizes.append(mark[0])
                    marks.append(mark[1])
                    bits.append(parity_sketch(mixed[low:high]))
                    keys.append(part_keys(shingles[low:high], percent) if mark not in seen else np.zeros(0, np.uint64))
                    seen.add(mark)
            counts = np.array([len(x) for x in keys], np.int64)
            flat, row = np.concatenate(keys), np.repeat(np.arange(len(keys)), counts)
            order = np.lexsort((row, flat))
            later = np.zeros(len(flat), bool)
            later[order[1:]] = flat[order[1:]] == flat[order[:-1]]

            def lists(chosen: np.ndarray) -> pa.Array:
                ends = np.append(0, np.cumsum(np.bincount(row[chosen], minlength=len(keys))))
                return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), as_long(flat[chosen]))

            words_at = pa.array(np.arange(len(bits) + 1, dtype=np.int32) * SKETCH_WORDS)
            yield pa.record_batch([pa.array(ids), pa.array(sizes, pa.int64()), as_long(np.array(marks, np.uint64)),
                                   pa.ListArray.from_arrays(words_at, pa.array(np.concatenate(bits))),
                                   lists(~later), lists(later)],
                                  ["doc_id", "n_shingles", "mark", "bits", "keys", "shared"])

    return docs.select("doc_id", "text").mapInArrow(
        task, "doc_id long, n_shingles long, mark long, bits array<long>, keys array<long>, shared array<long>")


def _similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for column in (2, 3):
                own = []
                for block in text_blocks(batch.column(column)):
                    shingles, offsets = shingle_sets(block, words)
                    own += [shingles[i:j] for i, j in zip(offsets[:-1], offsets[1:])]
                sets.append(own)
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)], np.int64)
            union = np.array([len(x) + len(y) for x, y in zip(*sets)], np.int64) - common
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    return both.mapInArrow(task, "a long, b long")


def similarity_classes(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links of similar sets reach."""
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    sketches = stored(_sketches(docs, words, percent), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy("n_shingles", "mark").agg(F.min("doc_id").alias("first_id"))
    members = stored(filled.select("doc_id", "n_shingles", "mark").join(classes, ["n_shingles", "mark"])
                     .select("doc_id", "first_id"), "set-classes")

    # Keys that at least two documents share. One row per task stands for all of its documents with the key.
    later = filled.select("doc_id", F.explode("shared").alias("key"))
    single = filled.select("doc_id", F.explode("keys").alias("key"))
    twice = F.count("*").over(Window.partitionBy("key")) > 1
    heads = later.select("key").distinct().withColumn("doc_id", F.lit(None).cast("long"))
    met = single.unionByName(heads).withColumn("twice", twice).where("twice and doc_id is not null").drop("twice")
    met = stored(met.unionByName(later).join(members, "doc_id").select("key", F.col("first_id").alias("doc_id")).distinct(),
                 "shared-parts")

    texts = stored(docs.select("doc_id", "text").join(met.select("doc_id").distinct(), "doc_id"), "candidates")
    least = met.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    tried = stored(met.join(least, "key").where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct(), "pairs")
    links = stored(_similar(tried, texts, words, percent), "links")
    groups = connected_components(links)

    # Pairs that share a part but are still in different groups: those outside the part's largest group, with the rest.
    placed = met.join(groups, met.doc_id == groups.id, "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("g"))
    main = (placed.groupBy("key", "g").count().groupBy("key")
            .agg(F.max_by("g", F.struct("count", "g")).alias("main"), F.count("*").alias("n")).where("n > 1").drop("n"))
    whole = sketches.select("doc_id", F.col("n_shingles").alias("n_y"), F.col("bits").alias("bits_y"))
    apart = stored(placed.join(main, "key").join(whole, "doc_id"), "apart")
    few = apart.where("g != main").select("key", F.col("doc_id").alias("x"), F.col("g").alias("h"),
                                          F.col("n_y").alias("n_x"), F.col("bits_y").alias("bits_x"))
    rest = (few.join(apart, "key").where("g != h").where(_may_be_similar(percent))
            .select(F.least("x", "doc_id").alias("a"), F.greatest("x", "doc_id").alias("b")).distinct()
            .join(tried, ["a", "b"], "left_anti"))
    links = links.unionByName(_similar(rest, texts, words, percent))
    groups = connected_components(links)
    return (sketches.select("doc_id", "n_shingles").join(members, "doc_id", "left")
            .join(groups, F.col("first_id") == groups.id, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 percent common four-word shingles."""
    return similarity_classes(read_table(spark, tables_dir, "documents"), words=4, percent=85)
