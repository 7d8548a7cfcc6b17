"""Pack tokenized documents into training sequences of a controlled source mixture.

Each source is a queue of tokens. Deficit round-robin serves the queues: per
round a queue earns its share of one sequence, sends as many whole slots of
``SLOT`` tokens as it has earned, and keeps the rest as its deficit for the
next round. So every sequence holds the target mixture to within a slot per
source, until a queue runs dry and the others take its room.

What a queue has sent after a round follows from the round's number alone. A
task can therefore resume the round-robin at any document, with the deficits
that the rounds before it left, wherever those were served. No task sees more
than its own documents and one count per queue.

Documents are cut freely and every token lies in exactly one piece. All
sequences are full but for the last tokens; these fill sequences of falling
powers of two, so nothing is padded.

Defined results: a null text is empty, and an empty document still has its end
id. A null source is a source of its own. Sources beyond the ``MAX_QUEUES``
largest share one queue. Columns besides ``doc_id``, ``text`` and ``source``
are ignored; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysafe.llm.pieces import binary_column, text_slices
from citysafe.llm.textblocks import spread
from citysafe.llm.token_files import text_encoder, with_end_ids
from citysafe.session import scratch_path
from citysafe.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE = 4096
SLOT = 64
MAX_QUEUES = 256
_WHOLE = 1_000_000  # shares are counted in millionths
_PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, `offset` long, ids binary")


@dataclass
class Schedule:
    """Where the round-robin puts each token of each queue, given the queues' lengths and shares in millionths."""

    tokens: np.ndarray
    shares: np.ndarray

    def __post_init__(self) -> None:
        self.slots = self.tokens // SLOT
        rest = self.tokens % SLOT  # less than a slot: served after all others
        self.rest_at = SLOT * self.slots.sum() + np.cumsum(rest) - rest
        total = int(self.tokens.sum())
        self.full, left = divmod(total, SEQUENCE)
        powers = [1 << b for b in reversed(range(SEQUENCE.bit_length())) if left >> b & 1]
        self.last_at = self.full * SEQUENCE + np.append(0, np.cumsum(powers)).astype(np.int64)

    def _sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Slots that a queue has sent after so many rounds."""
        return np.minimum(self.slots[queue], rounds * (self.shares[queue] * (SEQUENCE // SLOT)) // _WHOLE)

    def slot_place(self, queue: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Place of each queue's slot among all slots."""
        earned = self.shares[queue] * (SEQUENCE // SLOT)
        rounds = -(-(slot + 1) * _WHOLE // earned)  # the first round after which the queue has sent this slot
        place = slot.copy()
        for other in range(len(self.slots)):
            before = self._sent(other, rounds - 1)
            place += np.where(other < queue, self._sent(other, rounds), np.where(other > queue, before, 0))
        return place

    def sequence(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of a token's place in the whole order."""
        which = np.searchsorted(self.last_at, place, "right") - 1
        return (np.where(which < 0, place // SEQUENCE, self.full + which),
                np.where(which < 0, place % SEQUENCE, place - self.last_at[which]))

    def pieces(self, queue: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut documents, given as spans of their queues: document, start in it, length, sequence and offset."""
        end, slotted = first + length, self.slots[queue] * SLOT
        some = np.flatnonzero(first < slotted)
        slot, doc = spread(first[some] // SLOT, (np.minimum(end, slotted)[some] - 1) // SLOT)
        doc = some[doc]
        start = np.maximum(first[doc], slot * SLOT)
        place = self.slot_place(queue[doc], slot) * SLOT + start - slot * SLOT
        late = np.flatnonzero(end > slotted)
        token, late_doc = spread(np.maximum(first, slotted)[late], end[late] - 1)
        late_doc = late[late_doc]
        size = np.append(np.minimum(end[doc], slot * SLOT + SLOT) - start, np.ones_like(token))
        place = np.append(place, self.rest_at[queue[late_doc]] + token - slotted[late_doc])
        doc, start = np.append(doc, late_doc), np.append(start, token)
        order = np.lexsort((start, doc))
        doc, start, size, place = doc[order], start[order], size[order], place[order]
        sequence, offset = self.sequence(place)
        joined = (doc[1:] == doc[:-1]) & (place[1:] == place[:-1] + size[:-1]) & (sequence[1:] == sequence[:-1])
        new = np.flatnonzero(np.append(True, ~joined))
        return doc[new], start[new] - first[doc[new]], np.add.reduceat(size, new), sequence[new], offset[new]


def queue_names(docs: DataFrame) -> list[str | None]:
    """The sources with a queue of their own, those with most documents first."""
    largest = docs.groupBy("source").count().orderBy(F.desc("count"), "source").limit(MAX_QUEUES - 1)
    return [row.source for row in largest.collect()]


def tokenize_queues(docs: DataFrame, names: list[str | None], tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Each document's ids with its queue and, within its task's part of that queue, its place ``before``."""
    queues = docs.sparkSession.createDataFrame(list(enumerate(names)), "queue int, name string")
    numbered = docs.join(F.broadcast(queues), F.col("source").eqNullSafe(F.col("name")), "left").select(
        "doc_id", "text", F.coalesce(queues["queue"], F.lit(MAX_QUEUES - 1)))
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, vocabulary = text_encoder(tokenizer_json)
        width = "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"
        part, sent = TaskContext.get().partitionId(), np.zeros(MAX_QUEUES, np.int64)
        for batch in text_slices(batches, 1):
            ids, offsets = with_end_ids(*encode(batch.column(1).to_pylist()), end_id)
            queue, length = np.asarray(batch.column(2)), np.diff(offsets)
            order = np.argsort(queue, kind="stable")
            running = np.cumsum(length[order]) - length[order]
            starts = np.flatnonzero(np.diff(queue[order], prepend=-1))
            within = running - np.repeat(running[starts], np.diff(np.append(starts, len(order))))
            before = np.empty_like(length)
            before[order] = within + sent[queue[order]]
            np.add.at(sent, queue, length)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(np.full(len(queue), part, np.int32)),
                                   pa.array(before), pa.array(length), binary_column(ids.astype(width), offsets)],
                                  ["doc_id", "queue", "part", "before", "doc_tokens", "ids"])

    return numbered.mapInArrow(
        task, "doc_id long, queue int, part int, before long, doc_tokens long, ids binary")


def _shares(tokens: np.ndarray, names: list[str | None], mixture: dict[str | None, float] | None) -> np.ndarray:
    """Each queue's share in millionths, one at least; a queue without a target gets that least share."""
    weight = tokens.astype(float)
    if mixture is not None:
        weight = np.array([mixture.get(name, 0) for name in names] + [0] * (MAX_QUEUES - len(names)), float)
    return np.maximum(1, np.round(weight / max(weight.sum(), 1e-300) * _WHOLE)).astype(np.int64)


def pack_documents(docs: DataFrame, tokenizer_path: str, mixture: dict[str | None, float] | None = None) -> DataFrame:
    """Every piece of every document: its place in the document and in a sequence, and its ``ids``.

    ``mixture`` maps sources to target weights; without it, each source gets
    its share of all tokens, so that all last to the end. Ids are little-endian
    unsigned 32-bit integers. The ids are stored once in the shared scratch folder.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "packing")
    names = queue_names(docs)
    tokenize_queues(docs, names, tokenizer_path).write.parquet(path)
    coded = spark.read.parquet(path)
    sent = coded.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("n"))
    # One row per queue and task, so the running total of a queue is short.
    before = F.sum("n").over(Window.partitionBy("queue").orderBy("part")) - F.col("n")
    parts = sent.select("queue", "part", before.alias("parts_before"))
    tokens = np.zeros(MAX_QUEUES, np.int64)
    for queue, n in sent.groupBy("queue").agg(F.sum("n")).collect():  # MAX_QUEUES rows at most
        tokens[queue] = n
    schedule = Schedule(tokens, _shares(tokens, names, mixture))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x.slice(i, 2000) for x in batches for i in range(0, x.num_rows, 2000)):
            doc_id, queue, length = (batch.column(c) for c in ("doc_id", "queue", "doc_tokens"))
            first = np.asarray(batch.column("before")) + np.asarray(batch.column("parts_before"))
            doc, start, size, sequence, offset = schedule.pieces(np.asarray(queue), first, np.asarray(length))
            raw = batch.column("ids").to_pylist()
            width = len(raw[0]) // length[0].as_py() if len(raw) else 4
            ids = np.frombuffer(b"".join(raw), f"<u{width}").astype("<u4")
            # Pieces follow one another as their tokens do.
            yield pa.record_batch([doc_id.take(pa.array(doc)), pa.array(start), pa.array(size), length.take(pa.array(doc)),
                                   pa.array(sequence), pa.array(offset), binary_column(ids, np.append(0, np.cumsum(size)))],
                                  ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return coded.join(parts, ["queue", "part"]).select(
        "doc_id", "queue", "before", "parts_before", "doc_tokens", "ids").mapInArrow(task, _PIECES)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: its ``ids`` in order, and the documents that they come from with the length of each piece.

    A sequence has ``SEQUENCE`` ids at most, so its pieces fit one row.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", joined.alias("ids"),
        F.transform("parts", lambda part: F.struct(part["doc_id"].alias("doc_id"), part["length"].alias("length"))).alias("parts"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
