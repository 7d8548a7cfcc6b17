"""Remove long byte strings that occur more than once, with a growing family of suffix arrays.

Documents arrive in batches. Each batch gets a sorted array of suffixes: the
suffixes are those that winnowing picks (at least one inside every
``window`` bytes), and they are sorted by a fingerprint of their first
``seed`` bytes, which brings equal beginnings together just as alphabetical
order does. A new array is merge-scanned against the existing levels for
matches; two levels of equal size then merge into one of twice the size, so
n batches need about log2(n) levels and every suffix is rewritten about
log2(n) times. Arrays are tables bucketed and sorted by fingerprint, so a
scan needs no shuffle.

Matches only name candidates. ``repeats`` then settles which windows occur
again, exactly, including those of the first copy and inside one document.

Defined results: a null text is empty and loses nothing; texts shorter than
``window`` lose nothing; all copies lose a repeated string, whichever came
first; an empty table gives an empty result. Cuts may split a character, so
``kept`` is binary. Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citysafe.llm.repeats import covered_units, judge_runs, judge_windows, run_rows, with_spans
from citysafe.llm.textblocks import byte_values, text_blocks
from citysafe.session import scratch_path
from citysafe.sources.tables import read_table

WINDOW_BYTES = 200
SEED_BYTES = 120  # longer ones make more suffixes, but fewer windows to compare one by one
BATCHES = 4


def _bytes(block):
    return byte_values()[block.data], block.offsets


@dataclass
class Level:
    """One suffix array: its table and the number of batches that it holds."""

    table: str
    batches: int


class SuffixIndex:
    """The levels so far. ``add`` takes a batch and returns its matches and those that it causes in earlier batches."""

    def __init__(self, spark: SparkSession, window: int = WINDOW_BYTES, seed: int = SEED_BYTES,
                 earlier_only: bool = False):
        self.spark, self.window, self.seed, self.earlier_only = spark, window, seed, earlier_only
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[Level] = []

    def _store(self, suffixes: DataFrame) -> str:
        table = f"suffixes_{uuid.uuid4().hex[:12]}"
        (suffixes.repartition(self.buckets, "anchor").write.bucketBy(self.buckets, "anchor").sortBy("anchor")
         .saveAsTable(table))
        return table

    def _drop(self, level: Level) -> None:
        self.spark.sql(f"DROP TABLE {level.table}")

    def _merge_equal_levels(self) -> None:
        while len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches:
            right, left = self.levels.pop(), self.levels.pop()
            both = self.spark.table(left.table).unionByName(self.spark.table(right.table))
            self.levels.append(Level(self._store(both), left.batches + right.batches))
            self._drop(left)
            self._drop(right)

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch. Returns suffixes whose beginning occurs in another row of the batch or in a level.

        Use the result before the next ``add``, which may merge the levels that it reads.
        """
        self._merge_equal_levels()
        level = Level(self._store(run_rows(docs, _bytes, self.window, self.seed, self.earlier_only)), 1)
        new = self.spark.table(level.table)
        twice = new.where("open").groupBy("anchor").count().where("count > 1").select("anchor")
        found = [new.where("covered or detail"), new.where("open").join(twice, "anchor", "left_semi")]
        for existing in self.levels:
            old = self.spark.table(existing.table).where("open")
            found += [new.where("open").join(old.select("anchor"), "anchor", "left_semi"),
                      old.join(new.where("open").select("anchor"), "anchor", "left_semi")]
        self.levels.append(level)
        return reduce(DataFrame.unionByName, found)

    def close(self) -> None:
        """Drop the tables that this index made."""
        while self.levels:
            self._drop(self.levels.pop())


def repeats(docs: DataFrame, window: int = WINDOW_BYTES, seed: int = SEED_BYTES, batches: int = BATCHES,
            earlier_only: bool = False, columns: tuple[str, ...] = ()) -> DataFrame:
    """Spans (doc_id, first, last) of byte positions where a string of ``window`` bytes starts that occurs elsewhere.

    With ``earlier_only`` the string must also start in a document with a smaller id, which so keeps its copy.
    """
    spark = docs.sparkSession
    index = SuffixIndex(spark, window, seed, earlier_only)
    matches = scratch_path(spark, "suffix-matches")
    try:
        for batch in range(batches):
            part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
            index.add(part).write.mode("append").parquet(matches)
    finally:
        index.close()
    # A suffix can match in several scans; its row counts once.
    runs = judge_runs(spark.read.parquet(matches).distinct(), earlier_only)
    path = scratch_path(spark, "suffix-runs")
    runs.write.parquet(path)
    runs = spark.read.parquet(path)
    edges = judge_windows(docs, runs.where("detail"), _bytes, window, earlier_only, columns)
    return runs.where("covered").select("doc_id", "first", "last").unionByName(edges)


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES, seed: int = SEED_BYTES,
                   batches: int = BATCHES, earlier_only: bool = False, columns: tuple[str, ...] = ()) -> DataFrame:
    """Each document with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the rest.

    ``columns`` of ``docs`` follow unchanged.
    """
    texts = with_spans(docs, repeats(docs, window, seed, batches, earlier_only, columns), columns)

    def task(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for block in text_blocks(batch.column(1)):
                part = slice(block.first, block.last)
                size = part.stop - part.start
                gone = covered_units(batch.column(2)[part], batch.column(3)[part], size, block.offsets, window)
                cut = np.zeros(len(gone) + 1, bool)
                cut[block.offsets] = True
                begins = gone & (~np.append(False, gone[:-1]) | cut[:-1])
                sums = [np.diff(np.append(0, np.cumsum(x))[block.offsets]) for x in (gone, begins)]
                left = block.data[~gone].tobytes()
                ends = np.append(0, np.cumsum(~gone))[block.offsets].tolist()
                kept = [left[i:j] for i, j in zip(ends[:-1], ends[1:])]
                yield pa.record_batch([batch.column(0)[part], pa.array(np.diff(block.offsets)), pa.array(sums[0]),
                                       pa.array(sums[1]), pa.array(kept, pa.binary()),
                                       *(batch.column(4 + i)[part] for i in range(len(columns)))],
                                      ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *columns])

    more = [f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in columns]
    return texts.mapInArrow(task, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary" + "".join(more))


def whole_characters(column: str) -> Column:
    """UTF-8 bytes as text, without the parts of characters that a cut has split."""
    # One byte per character makes bytes visible to a regular expression.
    byte_text = F.decode(column, "ISO-8859-1")
    whole = (r"([\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3})|[\x80-\xFF]")
    return F.decode(F.encode(F.regexp_replace(byte_text, whole, "$1"), "ISO-8859-1"), "UTF-8")


def repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once all 200-byte strings that occur more than once are gone."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
