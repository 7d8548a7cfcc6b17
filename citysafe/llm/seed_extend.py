"""Remove passages that an earlier document already holds (seed and extend).

Documents meet on winnowed seeds of a few words. A seed found in several
documents is extended both ways over the windows that contain it, and the
matches join into maximal repeats, each at least ``window`` words long. The
document with the smallest id keeps a passage, later ones lose it.

Defined results: a null text has no words; a text of fewer than ``window``
words loses nothing; exact copies lose everything but in the document with
the smallest id; an empty table gives an empty result. Columns besides
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysafe.llm.repeats import covered_units, judge_runs, judge_windows, run_rows, with_spans
from citysafe.llm.textblocks import NON_BLANK, byte_values, split_words, text_blocks
from citysafe.session import scratch_path
from citysafe.sources.tables import read_table

WINDOW_WORDS = 13
SEED_WORDS = 5


def _words(block):
    words = split_words(block, NON_BLANK, byte_values())
    return words.value, words.offsets


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Spans (doc_id, first, last) of window starts, counted in words, that a document with a smaller id also has."""
    runs = judge_runs(run_rows(docs, _words, window, seed, earlier_only=True), earlier_only=True)
    path = scratch_path(docs.sparkSession, "seed-runs")
    runs.write.parquet(path)
    runs = docs.sparkSession.read.parquet(path)
    edges = judge_windows(docs, runs.where("detail and not covered"), _words, window, earlier_only=True)
    return runs.where("covered").select("doc_id", "first", "last").unionByName(edges)


def remove_passages(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Each document with ``n_words``, ``n_removed`` and ``kept``: its remaining words joined by one space."""
    texts = with_spans(docs, repeated_passages(docs, window, seed))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = split_words(block, NON_BLANK, byte_values())
                part = slice(block.first, block.last)
                gone = covered_units(batch.column(2)[part], batch.column(3)[part], part.stop - part.start,
                                     words.offsets, window)
                raw = block.data.tobytes()
                kept = []
                for low, high in zip(words.offsets[:-1], words.offsets[1:]):
                    stay = low + np.flatnonzero(~gone[low:high])
                    kept.append(b" ".join([raw[i:j] for i, j in zip(words.start[stay].tolist(), words.end[stay].tolist())]))
                removed = np.diff(np.append(0, np.cumsum(gone))[words.offsets])
                yield pa.record_batch([batch.column(0)[part], pa.array(np.diff(words.offsets)), pa.array(removed),
                                       pa.array(kept, pa.binary()).cast(pa.string())],
                                      ["doc_id", "n_words", "n_removed", "kept"])

    return texts.mapInArrow(task, "doc_id long, n_words long, n_removed long, kept string")


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once its passages of 13 or more words known from earlier documents are gone."""
    kept = remove_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
