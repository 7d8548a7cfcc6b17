"""Byte-level BPE encoding and decoding by replaying merges over a whole batch.

The distinct pieces of a batch of documents form one long symbol sequence. An
inverted index lists, for each merge, the positions of its symbol pair. Merges
are applied in rank order to all their positions at once, and only the pairs
next to a merged symbol are looked up again. So the cost follows the distinct
pieces and the merges that occur, not the length of the corpus.

Defined results: a null text encodes like an empty one, to no ids; decoding
gives back exactly the bytes of the text. Ids are kept as little-endian
unsigned 32-bit integers in a binary column. Columns besides ``doc_id`` and
``text`` are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysafe.llm.pieces import SPLIT_PATTERN, PartIndex, binary_column, take, text_slices
from citysafe.llm.textblocks import distinct
from citysafe.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
_GAP = -1  # symbol between pieces; pairs with nothing


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


class MergeReplay:
    """The merges of a vocabulary, as a sorted table from symbol pair to rank."""

    def __init__(self, tokens: list[bytes]):
        rank = {token: i for i, token in enumerate(tokens)}
        pairs = {(rank[t[:i]] << 32) | rank[t[i:]]: r for t, r in rank.items()
                 for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank}
        self._pairs = np.array(sorted(pairs), np.int64)
        self._ranks = np.array([pairs[x] for x in self._pairs.tolist()], np.int64)
        self._bytes = np.array([rank[bytes([b])] for b in range(256)], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each symbol pair, -1 where the vocabulary has no such merge."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pair) & (left >= 0) & (right >= 0), self._ranks[at], -1)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the number of ids of each piece."""
        raw = [piece.encode() for piece in pieces]
        ends = np.cumsum([len(x) + 1 for x in raw])
        data = np.frombuffer(b"\0" + b"\0".join(raw) + b"\0", np.uint8)
        symbol = self._bytes[data]
        symbol[0] = _GAP
        symbol[ends] = _GAP
        after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
        current = np.append(self._rank(symbol[:-1], symbol[1:]), -1)  # rank of the pair that begins here
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def index(at: np.ndarray) -> None:
            at = at[current[at] >= 0]
            if len(at):
                at = at[np.argsort(current[at], kind="stable")]
                ranks = current[at]
                cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
                for rank, part in zip(ranks[np.append(0, cuts)].tolist(), np.split(at, cuts)):
                    if rank not in places:
                        heapq.heappush(waiting, rank)
                    places[rank].append(part)

        index(np.arange(len(symbol)))
        while waiting:
            rank = heapq.heappop(waiting)
            at = distinct(np.concatenate(places.pop(rank)))
            at = at[current[at] == rank]
            if not len(at):
                continue
            # Pairs that share a symbol, as in "aaa": the leftmost merges, then every other one.
            fresh = np.append(True, after[at[:-1]] != at[1:])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0]
            gone = after[at]
            following = after[gone]
            symbol[at], symbol[gone], current[gone] = rank, _GAP - 1, -1
            after[at], before[following] = following, at
            touched = distinct(np.concatenate([before[at], at]))
            current[touched] = self._rank(symbol[touched], symbol[after[touched]])
            index(touched)
        left = symbol >= 0
        total = np.append(0, np.cumsum(left))
        return symbol[left], np.diff(total[np.append(0, ends)])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Each document's ``doc_id`` and ``ids``: its tokens as little-endian unsigned 32-bit integers."""
    tokens = read_ranks(ranks_path)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PartIndex(MergeReplay(tokens).encode, regex.compile(SPLIT_PATTERN).findall)
        for batch in text_slices(batches, 1):
            ids, offsets = index.encode(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), binary_column(ids.astype("<u4"), offsets)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(task, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for."""
    tokens = read_ranks(ranks_path)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.frombuffer(b"".join(tokens), np.uint8)
        offsets = np.append(0, np.cumsum([len(x) for x in tokens]))
        for batch in batches:
            texts = [take(flat, offsets, np.frombuffer(x or b"", "<u4")).tobytes() for x in batch.column("ids").to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(task, encoded.schema.simpleString()[7:-1].replace(":", " ") + ", decoded binary")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), ranks_path())
    return (decode_documents(encoded, ranks_path())
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))
