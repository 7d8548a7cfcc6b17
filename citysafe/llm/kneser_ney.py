"""Score text quality with an interpolated modified Kneser-Ney model of byte n-grams.

The model learns from trusted documents. One pass over the corpus counts the
n-grams of every task's documents, and all further work joins and groups
those count tables, sharded by n-gram: continuation counts, discounts and
back-off weights of each order, then the probability of every n-gram that any
document holds. Documents are scored shard by shard: a shard of at most
``SHARD_GRAMS`` probabilities goes to all tasks, each document sums the
logarithms of its n-grams in that shard, and the sums add up.

Text that a model has learned from looks better to it than new text of the same
quality. Trusted documents are therefore dealt into two halves by their text, so
that copies stay together, and each is scored by a model of the other half. All
other documents are scored by a model of both.

A document is kept while its perplexity stays under its language's limit: the
``QUANTILE`` of the trusted documents' perplexities in that language. Short
texts scatter more, so texts under ``MIN_BYTES`` are kept.

Defined results: a null or empty text has no perplexity and is kept; a missing
language is a language of its own; a language without trusted documents uses
the limit over all languages; without any trusted document everything is kept.
An empty table gives an empty result. Repeated label rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citysafe.llm.textblocks import Block, numbered, owner, text_blocks
from citysafe.session import scratch_path
from citysafe.sources.tables import read_table

ORDER = 4
SHARD_GRAMS = 2_000_000
QUANTILE = 0.99
MIN_BYTES = 100
#: The models, and the n-gram counts that each learns from: of both halves, and of all but the half in its name.
MODELS = {"logp": "n_0 + n_1", "logp_0": "n_1", "logp_1": "n_0"}


def packed_grams(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, packed into an integer, and the byte's text; zeros stand before a text."""
    text = owner(block.offsets)
    place = np.arange(len(block.data)) - block.offsets[:-1][text]
    grams = np.zeros(len(block.data), np.int64)
    for back in range(order - 1, -1, -1):
        grams <<= 8
        grams[back:] |= np.where(place[back:] >= back, block.data[: len(grams) - back], 0)
    return grams, text


def _count_grams(texts: DataFrame, order: int) -> DataFrame:
    """Counts (gram, n_0, n_1) of n-grams in each half of the trusted texts, zeros for those that only other texts hold.

    ``texts`` has the columns text and half; other texts have a half of -1.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.zeros(0, np.int64), [np.zeros(0, np.int64)] * 2
        for batch in batches:
            half = batch.column(1).to_numpy()
            for block in text_blocks(batch.column(0)):
                found, text = packed_grams(block, order)
                found, at = numbered(found)
                own = [np.bincount(at, half[block.first + text] == i, len(found)) for i in (0, 1)]
                grams, at = numbered(np.concatenate([grams, found]))
                counts = [np.bincount(at, np.concatenate(x), len(grams)).astype(np.int64) for x in zip(counts, own)]
        yield pa.record_batch([pa.array(grams), *map(pa.array, counts)], ["gram", "n_0", "n_1"])

    return (texts.mapInArrow(task, "gram long, n_0 long, n_1 long").groupBy("gram")
            .agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1")))


def _order_tables(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of one order's counts (gram, n): the discounted shares (gram, share) and back-off weights (context, weight)."""
    n = [F.count(F.when(F.col("n") == i, 1)).cast("double") for i in (1, 2, 3, 4)]
    n1, n2, n3, n4 = counts.agg(*n).first()
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    cut = [i - (i + 1) * y * after / before if before else 0.0 for i, before, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    # Without a discount nothing is left for n-grams that the model has not seen.
    cut = [c if c > 0 else i * 0.5 for i, c in enumerate(cut, 1)]
    discount = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
    rows = counts.withColumn("context", F.shiftright("gram", 8)).withColumn("cut", F.least(discount, F.col("n")))
    contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("weight"))
    shares = rows.join(contexts, "context").select("gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("share"))
    return shares, contexts.select("context", "weight")


def _suffix(gram: str, length: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << 8 * length) - 1))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def gram_probabilities(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, logp) for every row of ``counts``: its last byte's log probability after the others.

    Each order's counts are stored, so that no plan derives them again.
    """
    known = counts.select("gram", F.lit(1 / 256).alias("p"))
    levels, level = [], counts.where("n > 0")
    for length in range(order, 0, -1):
        levels.append((length, *_order_tables(level)))
        # Shorter n-grams count the different bytes that precede them.
        if length > 1:
            level = _stored(level.groupBy(_suffix("gram", length - 1).alias("gram")).agg(F.count("*").alias("n")), "continuations")
    for length, shares, contexts in reversed(levels):
        known = (known.withColumn("tail", _suffix("gram", length)).withColumn("context", F.shiftright("tail", 8))
                 .join(shares.withColumnRenamed("gram", "tail"), "tail", "left").join(contexts, "context", "left")
                 .select("gram", (F.coalesce("share", F.lit(0.0)) + F.coalesce("weight", F.lit(1.0)) * F.col("p")).alias("p")))
    return known.select("gram", F.log("p").alias("logp"))


def perplexities(docs: DataFrame, trusted: DataFrame, order: int = ORDER) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` and ``perplexity`` per byte under a model of the ``trusted`` doc_ids.

    The model of a trusted document has not learned from it.
    """
    spark = docs.sparkSession

    marks = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    halves = docs.select("doc_id", "text", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"))
    # Texts are dealt by id whatever the number of labels: their ids fit no broadcast at scale.
    texts = halves.join(marks.hint("merge"), "doc_id", "left").select("text", F.when(F.col("trusted"), F.col("half")).otherwise(-1).alias("half"))
    counts = _stored(_count_grams(texts, order), "gram-counts")
    # Stored one by one: a single plan for all models takes much of the driver's memory.
    models = [_stored(gram_probabilities(counts.select("gram", F.expr(n).alias("n")), order).withColumnRenamed("logp", name),
                     "gram-probabilities") for name, n in MODELS.items()]
    table = reduce(lambda a, b: a.join(b, "gram"), models)
    shards = -(-counts.count() // SHARD_GRAMS) or 1
    sums = None
    for shard in range(shards):
        part = table.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == shard).toPandas().sort_values("gram")
        model = spark.sparkContext.broadcast((part["gram"].to_numpy(), [part[name].to_numpy(np.float32) for name in MODELS]))

        def task(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            grams, logp = model.value
            for batch in batches:
                for block in text_blocks(batch.column(1)):
                    found, text = packed_grams(block, order)
                    found, at = numbered(found)
                    near = np.minimum(np.searchsorted(grams, found), max(0, len(grams) - 1))
                    values = [np.where(grams[near] == found, x[near], 0.0) if len(grams) else np.zeros(len(found)) for x in logp]
                    totals = [np.bincount(text, x[at], block.last - block.first) for x in values]
                    ids, half = (batch.column(i)[block.first: block.last] for i in (0, 2))
                    yield pa.record_batch([ids, half, pa.array(np.diff(block.offsets)), *map(pa.array, totals)],
                                          ["doc_id", "half", "n_bytes", *MODELS])

        scored = halves.mapInArrow(task, "doc_id long, half int, n_bytes long, logp double, logp_0 double, logp_1 double")
        sums = scored if sums is None else sums.unionByName(scored)
    if shards > 1:
        sums = sums.groupBy("doc_id", "half", "n_bytes").agg(*(F.sum(name).alias(name) for name in MODELS))
    unlearned = F.when(F.col("trusted"), F.when(F.col("half") == 0, F.col("logp_0")).otherwise(F.col("logp_1")))
    sums = sums.join(marks, "doc_id", "left").withColumn("logp", F.coalesce(unlearned, "logp"))
    return _stored(sums.select("doc_id", "n_bytes", F.when(F.col("n_bytes") > 0, F.exp(-F.col("logp") / F.col("n_bytes")))
                              .alias("perplexity")), "perplexities")


def judge_quality(docs: DataFrame, labels: DataFrame, order: int = ORDER) -> DataFrame:
    """Per document: ``doc_id``, ``lang``, ``n_bytes``, ``perplexity``, ``max_perplexity`` and ``kept``."""
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    scored = docs.select("doc_id", "lang").join(perplexities(docs, trusted, order), "doc_id", "left")
    good = scored.join(trusted, "doc_id", "left_semi").where(F.col("n_bytes") >= MIN_BYTES)
    limit = F.percentile_approx("perplexity", QUANTILE, 10_000).alias("max_perplexity")
    by_language = good.groupBy("lang").agg(limit).select(F.col("lang").alias("own"), "max_perplexity")
    overall = good.agg(limit).first()[0]
    # One row per language.
    judged = (scored.join(F.broadcast(by_language), F.col("lang").eqNullSafe(F.col("own")), "left")
              .withColumn("max_perplexity", F.coalesce("max_perplexity", F.lit(overall).cast("double"))))
    bad = (F.col("n_bytes") >= MIN_BYTES) & (F.col("perplexity") > F.col("max_perplexity"))
    return judged.select("doc_id", "lang", "n_bytes", "perplexity", "max_perplexity",
                         (~F.coalesce(bad, F.lit(False))).alias("kept"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of every document under a model of the documents labelled good."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
