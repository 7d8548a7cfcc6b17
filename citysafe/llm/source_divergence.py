"""Audit how the sources of a language differ in the words they use.

Each language keeps the terms that occur in at least ``MIN_DOCUMENTS`` of its
documents. Every source gives each kept term a smoothed frequency in billionths,
and two sources differ by the sum of ``(p - q)**2 / (p + q)`` over all terms.

The vocabulary is long and most of its counts are equal, zeros above all. So
terms with the same counts in all sources are merged, the vocabulary is ordered
by its counts, and each source's column becomes a few runs of equal values. Two
columns are compared run by run: where runs overlap, one term is compared and
its value counts as often as the overlap is long. All arithmetic is exact.

Defined results: null texts, languages and sources are read as empty text, and
an empty language or source is one like any other. A source without terms takes
part with zero counts. Only A to Z are lower-cased; every character beyond
ASCII belongs to a term. Columns besides ``text``, ``lang`` and ``source`` are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysafe.session import scratch_path
from citysafe.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
BILLION = 1_000_000_000
MOST_TERMS = 500_000  # distinct terms that a task counts before it passes them on
MATRIX_CELLS = 1 << 21  # vocabulary rows times sources that are compared at once
#: Bytes of UTF-8 text to term bytes: letters in lower case, blanks for the rest of ASCII.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` per ``lang``, ``source`` and ``term``, summed per task as far as memory allows."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, docs) in count.items():
                size = len(times)
                yield pa.record_batch(
                    [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                     pa.array(list(times), pa.binary()).cast(pa.string()), pa.array(list(times.values()), pa.int64()),
                     pa.array([docs[term] for term in times], pa.int64())], ["lang", "source", "term", "n", "docs"])
            count.clear()

        size = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.encode().translate(_TERM_BYTES).split()
                times, docs = count[lang, source]
                size -= len(times)
                times.update(terms)
                docs.update(set(terms))
                size += len(times)
                if size > MOST_TERMS:
                    yield from passed_on()
                    size = 0
        yield from passed_on()

    return docs.select("lang", "source", "text").mapInArrow(task, "lang string, source string, term string, n long, docs long")


def vocabulary(counted: DataFrame) -> DataFrame:
    """Kept terms of each language: occurrences ``n`` in all, and ``counts`` per source that has the term.

    A term has one row per task and source at most, and ``counts`` one entry per source.
    """
    per_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = per_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
    return terms.where(F.col("docs") >= MIN_DOCUMENTS).drop("docs")


def group_sizes(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Per language and source: occurrences of kept terms in the source (``group_n``) and language, and kept ``terms``."""
    by_language = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_n"))
    by_source = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("group_n"))
    groups = docs.select("lang", "source").distinct()
    return groups.join(by_source, ["lang", "source"], "left").join(by_language, "lang", "left").na.fill(0)


def _frequency(n: str, total: str) -> Column:
    """Smoothed frequency in billionths, from column names; decimals keep the product exact for any count."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20,0)) * cast({BILLION} as decimal(10,0)))"
                  f" div cast({total} + 2 * terms as decimal(20,0))")


class RunColumns:
    """Some vocabulary rows of a language as a column of runs per source."""

    def __init__(self, counts: np.ndarray, repeats: np.ndarray, totals: list[int], terms: int):
        self._before = np.append(0, np.cumsum(repeats))  # terms before each row
        self._starts, self._values = [], []
        for column, total in zip(counts, totals):
            starts = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
            found, place = np.unique(column[starts], return_inverse=True)
            values = [1 + BILLION * (n + 2) // (total + 2 * terms) for n in found.tolist()]
            self._starts.append(starts)
            self._values.append(np.array(values, np.int64)[place])

    def difference(self, a: int, b: int) -> int:
        """Sum of the two sources' differences over all terms, a run overlap at a time."""
        starts = np.union1d(self._starts[a], self._starts[b])
        p, q = (self._values[i][np.searchsorted(self._starts[i], starts, "right") - 1] for i in (a, b))
        length = np.diff(self._before[np.append(starts, -1)])
        return int(((p - q) ** 2 // (p + q) * length).sum())


def source_differences(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """``value`` for each pair of a language's sources, the lesser name first."""
    known: dict[str, list] = defaultdict(list)
    # One row per source of a language; the result has one per pair of them.
    for row in sizes.orderBy("lang", "source").collect():
        known[row.lang].append(row)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        for batch in batches:
            langs = np.asarray(batch.column(0).dictionary_encode().indices)
            cuts = [0, *(np.flatnonzero(np.diff(langs)) + 1).tolist(), batch.num_rows]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                lang = batch.column(0)[begin].as_py()
                groups = known[lang]
                names = pa.array([row.source for row in groups])
                step = max(1, MATRIX_CELLS // len(groups))
                for part in (batch.slice(i, min(step, end - i)) for i in range(begin, end, step)):
                    found = part.column(1).flatten()
                    size = np.diff(np.asarray(part.column(1).offsets))
                    counts = np.zeros((len(groups), part.num_rows), np.int64)
                    which = np.asarray(pc.index_in(found.field(0), names))
                    counts[which, np.repeat(np.arange(part.num_rows), size)] = np.asarray(found.field(1))
                    columns = RunColumns(counts, np.asarray(part.column(2)), [row.group_n for row in groups], groups[0].terms)
                    for a, b in combinations(range(len(groups)), 2):
                        sums[lang, a, b] += columns.difference(a, b)
        yield pa.RecordBatch.from_pylist(
            [{"lang": lang, "source": known[lang][a].source, "item": known[lang][b].source, "value": value}
             for (lang, a, b), value in sums.items()],
            pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]))

    merged = terms.groupBy("lang", "counts").agg(F.count("*").alias("repeats"))
    ordered = merged.repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts")
    partial = ordered.select("lang", "counts", "repeats").mapInArrow(task, "lang string, source string, item string, value long")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame) -> DataFrame:
    """Per language and source, how far every other source is (``part`` pair) and its most typical terms (``term``)."""
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    spark = docs.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    terms = stored(vocabulary(term_counts(filled)), "vocabulary")
    sizes = stored(group_sizes(filled, terms), "group-sizes")
    half = source_differences(terms, sizes)
    found = half.unionByName(half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    names = sizes.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item")
    pairs = pairs.join(found, ["lang", "source", "item"], "left").na.fill(0, "value")

    each = terms.select("lang", F.col("term").alias("item"), F.col("n").alias("all_n"), F.inline("counts"))
    each = each.join(sizes, ["lang", "source"]).withColumns(
        {"p": _frequency("n", "group_n"), "q": _frequency("all_n", "lang_n")}).where("p > q")
    typical = each.select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", place.alias("rank"))
            .unionByName(typical.select("lang", "source", F.lit("term").alias("part"), "item", "value", place.alias("rank"))
                         .where(F.col("rank") <= TOP_TERMS)))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of each language and every source's most typical terms."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
