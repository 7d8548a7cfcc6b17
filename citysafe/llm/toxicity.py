"""Score toxicity with character n-grams scaled by naive Bayes log-count ratios.

Each n-gram of a text is a yes-or-no feature. Its value is the logarithm of
how much likelier toxic training texts are to hold it than others, and a
logistic regression over these values learns what to make of them. Only
n-grams whose frequency differs clearly between the two classes take part.

Training uses at most ``MAX_TEXTS`` labelled texts, chosen by a hash of their
id; scoring reads every whole text of any number of documents.

Defined results: null and empty texts get the score of a text without any
telling n-gram; without labelled texts of both classes every score is 0; an
empty table gives an empty result. Columns besides those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citysafe.llm.pieces import take
from citysafe.llm.textblocks import Block, distinct, owner, text_blocks
from citysafe.sources.tables import read_table

LENGTHS = (4, 6, 8)
BUCKETS = 1 << 20
MAX_TEXTS = 40_000
STEP_ENTRIES = 1 << 20  # features that a step of the regression learns from
MIN_DEVIATIONS = 5.0
TOXIC_FROM = 0.3


def _features(block: Block, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs of a block's n-grams whose bucket is in ``keep``; A-Z count as a-z."""
    data = block.data.astype(np.uint64)
    data[(data >= 65) & (data <= 90)] += np.uint64(32)
    text, found = owner(block.offsets), []
    gram = np.zeros(len(data), np.uint64)
    for length in range(1, min(max(LENGTHS), len(data)) + 1):
        size = len(data) - length + 1
        gram = (gram[:size] << np.uint64(8)) | data[length - 1:]
        if length not in LENGTHS:
            continue
        bucket = ((gram + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        hit = np.flatnonzero(keep[bucket] & (text[:size] == text[length - 1:]))
        found.append(text[hit] * BUCKETS + bucket[hit])
    pairs = distinct(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class ToxicityModel:
    """A weight per n-gram bucket, zero for most, and a constant."""

    weights: np.ndarray
    bias: float

    def probabilities(self, block: Block) -> np.ndarray:
        text, bucket = _features(block, self.weights != 0)
        total = np.bincount(text, self.weights[bucket], len(block.offsets) - 1) + self.bias
        with np.errstate(over="ignore"):  # far below zero the score is 0
            return 1 / (1 + np.exp(-total))


def _regression(features: np.ndarray, starts: np.ndarray, scale: np.ndarray, labels: np.ndarray,
                steps: int = 400, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient descent with adaptive, shrinking steps.

    Text i has the features ``features[starts[i]:starts[i + 1]]``; the value of feature f is always ``scale[f]``.
    A step learns from about ``STEP_ENTRIES`` of them: from all texts if these are few, or else from the
    next ones of a random order, so that the time doesn't grow with the number of texts.
    """
    texts, random = len(labels), np.random.default_rng(0)
    share = max(1, min(texts, STEP_ENTRIES * texts // max(1, len(features))))
    weights, slope, spread = np.zeros(len(scale) + 1), np.zeros(len(scale) + 1), np.zeros(len(scale) + 1)
    order = np.zeros(0, np.int64)
    for i in range(1, steps + 1):
        if len(order) < share:
            order = np.append(order, random.permutation(texts))
        chosen, order = order[:share], order[share:]
        held, rows = take(features, starts, chosen), np.repeat(np.arange(share), np.diff(starts)[chosen])
        total = np.bincount(rows, (weights[:-1] * scale)[held], share) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(total, -500, 500))) - labels[chosen]) / share
        gradient = np.append(decay * weights[:-1] + scale * np.bincount(held, error[rows], len(scale)), error.sum())
        slope = 0.9 * slope + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        weights -= 0.1 * (1 - (i - 1) / steps) * (slope / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-9)
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), null labels left out."""
    chosen = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(max_texts))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = np.zeros((2, BUCKETS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            toxic = batch.column(1).to_numpy().astype(np.int64)
            size += np.bincount(toxic, minlength=2)
            for block in text_blocks(batch.column(0)):
                text, bucket = _features(block, np.ones(BUCKETS, bool))
                for kind in (0, 1):
                    total[kind] += np.bincount(bucket[toxic[block.first + text] == kind], minlength=BUCKETS)
        held = np.flatnonzero(total.any(0))
        yield pa.record_batch([pa.array(np.append(held, -1)), *(pa.array(np.append(total[k][held], size[k])) for k in (0, 1))],
                              ["bucket", "clean", "toxic"])

    counts = (texts.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("bucket = -1 or clean + toxic >= 5").toArrow())
    buckets, clean, toxic = (counts.column(c).to_numpy() for c in ("bucket", "clean", "toxic"))
    size = buckets == -1
    n_clean, n_toxic = float(clean[size].sum()), float(toxic[size].sum())
    weights = np.zeros(BUCKETS, np.float64)
    if not n_clean or not n_toxic:
        return ToxicityModel(weights, -np.inf)
    buckets, clean, toxic = (x[~size] for x in (buckets, clean, toxic))
    share = (clean + toxic) / (n_clean + n_toxic)
    deviation = np.sqrt(share * (1 - share) * (1 / n_clean + 1 / n_toxic)) + 1e-12
    telling = np.abs(toxic / n_toxic - clean / n_clean) > MIN_DEVIATIONS * deviation
    ratio = np.zeros(BUCKETS)
    ratio[buckets[telling]] = np.log(
        ((toxic + 1) / (n_toxic + 2)) / ((clean + 1) / (n_clean + 2)))[telling]
    del counts, buckets, clean, toxic, share, deviation, telling
    keep = ratio != 0
    number = (np.cumsum(keep) - 1).astype(np.int32)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                text, bucket = _features(block, keep)
                ends = np.searchsorted(text, np.arange(block.last - block.first + 1)).astype(np.int32)
                yield pa.record_batch([pa.ListArray.from_arrays(pa.array(ends), pa.array(number[bucket])),
                                       batch.column(1)[block.first: block.last]], ["features", "toxic"])

    # The driver holds one 32-bit number for each feature of each text that is learned from.
    batches = texts.mapInArrow(collect, "features array<int>, toxic double").toArrow().to_batches()
    labels = np.concatenate([batch.column(1).to_numpy() for batch in batches])
    starts = np.append(0, np.cumsum(np.concatenate([batch.column(0).value_lengths().to_numpy() for batch in batches]), dtype=np.int64))
    features, at = np.empty(starts[-1], np.int32), 0
    for i, batch in enumerate(batches):
        part, batches[i] = batch.column(0).flatten().to_numpy(), None
        features[at: at + len(part)], at = part, at + len(part)
    learned, bias = _regression(features, starts, ratio[keep], labels)
    weights[keep] = learned
    return ToxicityModel(weights * ratio, bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each ``doc_id`` with ``score``, the probability that its text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                yield pa.record_batch([batch.column(0)[block.first: block.last],
                                       pa.array(shared.value.probabilities(block))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(task, "doc_id long, score double")


def held_out(folds: int, fold: int) -> Column:
    """Whether a hash of the document's id puts it in the fold that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, from a model that never saw a quarter of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(4, 2))
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
