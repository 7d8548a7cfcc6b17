"""Find every repeated window of fixed length in a corpus without listing all windows.

A corpus has about as many windows as bytes or words, too many to shuffle.
So windows are grouped into runs that share an anchor (winnowing, see
``textblocks.window_runs``), and only runs are compared:

1. An anchor seen once settles its whole run: nothing in it repeats.
2. An anchor that is always seen in the same context settles its runs too:
   all their windows repeat.
3. Only where an anchor occurs in different contexts, at the edges of
   repeated passages, are single windows hashed and compared.

Each task first settles what it can among its own documents and sends one
witness per anchor, so a passage held by a third of all documents costs one
row per task and not one row per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citysafe.llm.textblocks import SpanHasher, as_long, spread, text_blocks, window_runs

_RUN_SCHEMA = ("doc_id long, first int, last int, anchor long, context long, "
               "open boolean, covered boolean, detail boolean")


def settle(anchor: np.ndarray, context: np.ndarray, doc: np.ndarray,
           earlier_only: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Judge one task's rows against each other.

    Returns masks: ``open`` rows still have to meet the other tasks' rows,
    ``covered`` rows are repeats for certain, ``detail`` rows need their
    windows compared one by one. With ``earlier_only`` a row is a repeat only
    of a document with a smaller id, else of any other row.
    """
    n = len(anchor)
    if not n:
        return np.zeros(0, bool), np.zeros(0, bool), np.zeros(0, bool)
    order = np.lexsort((doc, context, anchor))
    a, c, d = anchor[order], context[order], doc[order]
    new_anchor = np.append(True, a[1:] != a[:-1])
    new_class = new_anchor | np.append(True, c[1:] != c[:-1])
    group, kind = np.cumsum(new_anchor) - 1, np.cumsum(new_class) - 1
    mixed = (np.bincount(group, new_class) > 1)[group]
    if earlier_only:
        covered = d > d[new_class][kind]
        detail = mixed & ~covered
        opened = new_anchor | (~mixed & ~covered)
    else:
        covered = (np.bincount(kind) > 1)[kind]
        detail = mixed & new_class
        opened = new_anchor
    masks = np.empty((3, n), bool)
    masks[:, order] = opened, covered, detail
    return masks[0], masks[1], masks[2]


def judge_runs(rows: DataFrame, earlier_only: bool) -> DataFrame:
    """Let the open rows of all tasks meet, one group per anchor."""
    same = Window.partitionBy("open", "anchor")
    # A witness may also stand for rows of its task in other contexts; then it is a detail row itself.
    mixed = (F.min("context").over(same) != F.max("context").over(same)) | F.max("detail").over(same)
    again = (F.min("doc_id").over(same) < F.col("doc_id")) if earlier_only else F.count("*").over(same) > 1
    return (rows.withColumn("mixed", mixed).withColumn("again", again)
            .withColumn("covered", F.col("covered") | (F.col("open") & F.col("again") & ~F.col("mixed")))
            .withColumn("detail", F.col("detail") | (F.col("open") & F.col("mixed")))
            .where("covered or detail")
            .select("doc_id", "first", "last", "covered", "detail"))


def _batch(doc, first, last, anchor, context, earlier_only: bool) -> pa.RecordBatch:
    opened, covered, detail = settle(anchor, context, doc, earlier_only)
    keep = opened | covered | detail
    # Settled rows only pass through the exchange, so any key will do.
    key = np.where(opened, anchor, doc.astype(np.uint64))
    columns = [pa.array(doc[keep]), pa.array(first[keep].astype(np.int32)), pa.array(last[keep].astype(np.int32)),
               as_long(key[keep]), as_long(context[keep]), *(pa.array(x[keep]) for x in (opened, covered, detail))]
    return pa.record_batch(columns, ["doc_id", "first", "last", "anchor", "context", "open", "covered", "detail"])


def run_rows(docs: DataFrame, units, window: int, seed: int, earlier_only: bool) -> DataFrame:
    """One row per run of windows, settled within each task as far as possible."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(zero_copy_only=False), []
            for block in text_blocks(batch.column(1)):
                values, offsets = units(block)
                runs = window_runs(values, offsets, window, seed)
                base = offsets[:-1][runs.text]
                found.append((ids[block.first + runs.text], runs.first - base, runs.last - base, runs.anchor, runs.context))
            if found:
                yield _batch(*(np.concatenate(x) for x in zip(*found)), earlier_only)

    return docs.select("doc_id", "text").mapInArrow(task, _RUN_SCHEMA)


def judge_windows(docs: DataFrame, spans: DataFrame, units, window: int, earlier_only: bool,
                  columns: tuple[str, ...] = ()) -> DataFrame:
    """Compare the windows starting in ``spans`` (doc_id, first, last) one by one; returns the repeated ones.

    Documents without spans join too, so this join reads the same exchange of
    texts as a later ``with_spans`` with the same ``columns``. These rows are the most
    numerous ones, so each holds its place and two flags in one number.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids, found = batch.column(0).to_numpy(zero_copy_only=False), []
            firsts, lasts = batch.column(2), batch.column(3)
            for block in text_blocks(batch.column(1)):
                values, offsets = units(block)
                part = slice(block.first, block.last)
                first = firsts[part].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                last = lasts[part].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                text = np.repeat(np.arange(block.last - block.first), np.diff(firsts[part].offsets.to_numpy()))
                at, which = spread(first, last)
                text = text[which]
                begin = at + offsets[:-1][text]
                found.append((ids[block.first + text], at, SpanHasher(values)(begin, begin + window)))
            if found:
                doc, at, value = (np.concatenate(x) for x in zip(*found))
                opened, covered, _ = settle(value, np.zeros(len(value), np.uint64), doc, earlier_only)
                keep = opened | covered
                yield pa.record_batch([pa.array(doc[keep]), as_long(value[keep]),
                                       pa.array((at * 4 + opened * 2 + covered)[keep])], ["doc_id", "value", "place"])

    rows = with_spans(docs, spans, columns).mapInArrow(task, "doc_id long, value long, place long")
    opened = F.col("place").bitwiseAND(F.lit(2)) > 0
    same = Window.partitionBy("value")
    again = (F.min(F.when(opened, F.col("doc_id"))).over(same) < F.col("doc_id") if earlier_only
             else F.sum(opened.cast("int")).over(same) > 1)
    at = F.shiftright("place", 2).cast("int")
    return (rows.withColumn("again", again).where(F.col("again") | (F.col("place").bitwiseAND(F.lit(1)) > 0))
            .select("doc_id", at.alias("first"), at.alias("last")))


def with_spans(docs: DataFrame, spans: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Each document with the arrays ``first`` and ``last`` of its spans, null where it has none, and ``columns``."""
    # Both ends in one number take a quarter of the room that a struct takes in the exchange.
    ends = F.shiftleft(F.col("first").cast("long"), 32).bitwiseOR(F.col("last").cast("long"))
    wanted = spans.groupBy("doc_id").agg(F.collect_list(ends).alias("spans"))
    return (docs.select("doc_id", "text", *columns).join(wanted, "doc_id", "left")
            .select("doc_id", "text", F.transform("spans", lambda x: F.shiftright(x, 32).cast("int")).alias("first"),
                    F.transform("spans", lambda x: x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")).alias("last"), *columns))


def covered_units(first: pa.Array, last: pa.Array, n_texts: int, offsets: np.ndarray, window: int) -> np.ndarray:
    """Mark the units of a block that windows starting in the texts' spans cover."""
    total = np.zeros(offsets[-1] + 1, np.int64)
    if len(first) > first.null_count:
        counts = np.array([0 if x is None else x for x in first.value_lengths().to_pylist()])
        base = np.repeat(offsets[:-1], counts)
        np.add.at(total, base + first.flatten().to_numpy(zero_copy_only=False), 1)
        np.add.at(total, base + last.flatten().to_numpy(zero_copy_only=False) + window, -1)
    return np.cumsum(total)[:-1] > 0
