"""All stages of the corpus pipeline on odd texts, with columns whose names operators use inside."""

import hashlib
import os

import corpus_pipeline
from tests.llm.rows import documents, odd_texts


def write_tables(spark, folder, texts):
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    quality = [(i, int(i < 12), 0) for i in range(min(12, len(texts)))]
    spark.createDataFrame(quality, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    passages = [("leak", " ".join(texts[4].split(" ")[:20]))] if texts else []
    spark.createDataFrame(passages, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_keep_clean_documents(spark, scratch):
    texts = odd_texts()
    write_tables(spark, scratch, texts)
    docs, kept = documents(spark, texts), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        if name != "byte_bpe":
            assert result.columns == docs.columns
        path = os.path.join(scratch, name)
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert len(kept[name]) == docs.count()
    missing = {i for i, text in enumerate(texts) if not text}
    assert all(missing <= set(rows) for rows in kept.values())
    # Documents 12 and 13 copy the first one, and 14 nearly copies the second.
    assert 0 in kept["near_duplicates"] and not {12, 13, 14} & set(kept["near_duplicates"])
    assert 4 in kept["repeated_strings"] and 4 not in kept["benchmark_decontamination"]
    assert {1, 2, 3, 5, 6, 7, 8, 9, 10, 11} <= set(kept["byte_bpe"])
    for i, row in kept["byte_bpe"].items():
        text = kept["benchmark_decontamination"][i].text or ""
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest() and (row.n_tokens > 0) == (text != "")
    assert all(kept["repeated_strings"][i].kept == "x" and kept["repeated_strings"][i].first == 1 for i in kept["repeated_strings"])


def test_no_documents(spark, scratch):
    write_tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
