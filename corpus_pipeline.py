"""Turn raw documents into tokens for training, in stages.

Each stage works on what the one before it kept and is stored before the next
one starts, so a failed run loses one stage at most. All but the last return
the columns of ``documents``.

1. Reject documents that read unlike trusted text of their language.
2. Keep one document of each group of near duplicates, that with the smallest id.
3. Cut long strings that an earlier document already has; a document that
   consists of nothing else goes.
4. Drop documents that are contaminated with benchmark passages.
5. Encode what is left, and decode it again to confirm that nothing is lost.

Documents with a null or empty text pass all stages and have no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysafe.llm import bpe, kneser_ney, phrase_index, sketch_join, suffix_index
from citysafe.session import scratch_path
from citysafe.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, kneser_ney.judge_quality(docs, read_table(spark, sf_dir, "labels")).where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, sketch_join.similarity_classes(docs).where("component_id < doc_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # One column holds all the others, whose names may be those that the operator uses itself.
    rows = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document_row"))
    cut = suffix_index.remove_repeats(rows, earlier_only=True, columns=("document_row",))
    text = F.when(F.col("n_removed") > 0, suffix_index.whole_characters("kept")).otherwise(F.decode("kept", "UTF-8"))
    cut = cut.where("n_bytes = 0 or n_removed < n_bytes").select("document_row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col(f"document_row.`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    hits = phrase_index.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, hits.where(phrase_index.is_contaminated()))


def encode_and_confirm(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``decoded_sha256``, the digest of the text that the ids decode to."""
    decoded = bpe.decode_documents(bpe.encode_documents(docs, bpe.ranks_path()), bpe.ranks_path())
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality_classifier", reject_poor_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_strings", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode_and_confirm),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokens of what remains."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
