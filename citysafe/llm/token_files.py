"""Write a tokenized corpus as binary files and read documents back by offset.

A file holds the ids of its documents in a row, as 16-bit integers when the
vocabulary allows, else 32-bit. The document boundaries follow in Elias-Fano
coding, then the document ids, then a fixed-size trailer:

    ids | boundaries | document ids (int64, missing ones first) | trailer

Documents are in ascending ``doc_id`` order within and across files. A task
writes under a name of its own, and only the names in the manifest count, so
a task that is repeated after a lost executor does no harm.

Defined results: a null text is empty; every document ends with ``END_ID``, so
an empty one holds just that; an empty table gives an empty manifest. Columns
besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysafe.llm.elias_fano import EliasFano
from citysafe.llm.pieces import SPLIT_PATTERN, PartIndex, text_slices
from citysafe.session import scratch_path
from citysafe.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
READ_IDS = 1 << 20  # ids per batch when reading
_TRAILER = "<4sBQQQQ"  # mark, bytes per id, ids, bytes of boundaries, documents, missing document ids
_MARK = b"TOK1"


def _parts(spec: dict) -> tuple[str, Callable[[str], list[str]]] | None:
    """For ``PartIndex``, the lead and split of a tokenizer that never joins what a space parts; else None."""
    split = spec["pre_tokenizer"] or {}
    if (spec["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space")):
        return " ", regex.compile(SPLIT_PATTERN).findall
    first = (split.get("pretokenizers") or [split])[0]
    steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
    if (steps == ["NFC", "Replace", "Lowercase"] and first.get("type") == "Split" and first["behavior"] == "Removed"
            and first["invert"] and not regex.search(first["pattern"]["Regex"], " ")):
        words = regex.compile(first["pattern"]["Regex"]).findall
        # Composing characters may join pieces, so other parts are left to the tokenizer.
        return "", lambda part: words(part.lower()) if part.isascii() else [part]
    return None


@lru_cache(maxsize=2)  # a Python worker runs many tasks, which share what it has learned
def text_encoder(tokenizer_json: str) -> tuple[Callable[[list[str | None]], tuple[np.ndarray, np.ndarray]], int]:
    """A function from texts to their ids in a row and where each text begins, and the size of the vocabulary.

    Tokenizers that never join what a space parts encode distinct pieces once. Others get whole texts.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text

    def encode_pieces(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))

    def encode_whole(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast([x or "" for x in texts], add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.append(0, np.cumsum([len(x) for x in found]))

    parts = _parts(json.loads(tokenizer_json))
    return encode_whole if parts is None else PartIndex(encode_pieces, parts[1], parts[0]).encode, tokenizer.get_vocab_size()


def with_end_ids(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's ids."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Write the files under ``folder`` and return their manifest, one row per file, stored beside them."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches, 1)
        batch = next(slices, None)
        if batch is None:
            return
        encode, vocabulary = text_encoder(tokenizer_json)
        width = "<u2" if vocabulary <= 1 << 16 else "<u4"
        place = TaskContext.get().partitionId()
        name = f"{place:08d}-{uuid.uuid4().hex}.tokens"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        lengths, ids = [], []
        with store.open_output_stream(f"{root}/{name}") as out:
            while batch is not None:
                found, offsets = with_end_ids(*encode(batch.column(1).to_pylist()), END_ID)
                out.write(found.astype(width).tobytes())
                lengths += np.diff(offsets).tolist()
                ids += batch.column(0).to_pylist()
                batch = next(slices, None)
            boundaries = EliasFano.encode(np.cumsum(lengths)).to_bytes()
            missing = ids.count(None)
            out.write(boundaries + np.array(ids[missing:], "<i8").tobytes())
            out.write(struct.pack(_TRAILER, _MARK, np.dtype(width).itemsize, sum(lengths), len(boundaries), len(ids), missing))
        yield pa.RecordBatch.from_pylist([{"place": place, "name": name, "n_docs": len(ids), "n_ids": sum(lengths)}])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = f"{folder}/manifest.parquet"
    ordered.mapInArrow(task, "place long, name string, n_docs long, n_ids long").write.parquet(manifest)
    return docs.sparkSession.read.parquet(manifest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it) and ``ids`` as unsigned 32-bit integers."""
    files = spark.read.parquet(f"{folder}/manifest.parquet")
    # One row per file, so the running total fits one task.
    before = F.sum("n_ids").over(Window.orderBy("place")) - F.col("n_ids")
    files = files.select("name", before.alias("before"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{root}/{row['name']}") as file:
                size = struct.calcsize(_TRAILER)
                end = file.size() - size
                mark, width, n_ids, n_bytes, n_docs, missing = struct.unpack(_TRAILER, file.read_at(size, end))
                if mark != _MARK:
                    raise ValueError(f"{row['name']} is not a token file")
                tail = file.read_at(end - n_ids * width, n_ids * width)  # boundaries and document ids
                ends = EliasFano.from_bytes(tail[:n_bytes]).values()
                doc_ids = [None] * missing + np.frombuffer(tail[n_bytes:], "<i8").tolist()
                starts = np.append(0, ends[:-1])
                first = 0
                while first < n_docs:  # whole documents, about READ_IDS ids at a time
                    last = max(first + 1, int(np.searchsorted(ends, starts[first] + READ_IDS, "right")))
                    data = file.read_at(int(ends[last - 1] - starts[first]) * width, int(starts[first]) * width)
                    ids = np.frombuffer(data, f"<u{width}").astype("<u4")
                    cuts = np.append(starts[first:last], ends[last - 1]) - starts[first]
                    parts = [ids[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
                    yield pa.record_batch([pa.array(doc_ids[first:last], pa.int64()),
                                           pa.array(starts[first:last] + row["before"]), pa.array(parts, pa.binary())],
                                          ["doc_id", "start", "ids"])
                    first = last

    spread = files.repartition(spark.sparkContext.defaultParallelism * 4, "name")
    return spread.mapInArrow(task, "doc_id long, start long, ids binary")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place, length and checksum."""
    folder = scratch_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
