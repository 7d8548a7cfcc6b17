"""Packed sequences: nothing lost, nothing padded, sources mixed as asked."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from citysafe.llm import packing
from tests.llm.rows import documents, odd_texts, sentence

TEXTS = [*odd_texts(), "aaaaaaa aaaa", "Don't 'TIS ''s  x\n\n y\t ", "<|endoftext|> naïve ½ ² 日本語", "\x00\x1c\x01 \x1c\x7f", "é ́a"]


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID] for text in texts]


@pytest.mark.parametrize("texts", [TEXTS, TEXTS * 3, ["one"], [None], []])
def test_sequences_hold_every_token_once(spark, texts):
    pieces = packing.pack_documents(documents(spark, texts), tokenizer_path()).cache()
    found, lengths = defaultdict(list), Counter()
    for row in pieces.orderBy("doc_id", "start").collect():
        assert row.start == len(found[row.doc_id]) and row.length * 4 == len(row.ids) > 0
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        lengths[row.sequence_id] += row.length
    assert [found[i] for i in range(len(texts))] == expected_ids(texts)
    assert sorted(lengths) == list(range(len(lengths)))
    assert all(n == packing.SEQUENCE or n & (n - 1) == 0 for n in lengths.values())
    assert all(lengths[i] == packing.SEQUENCE for i in range(sum(lengths.values()) // packing.SEQUENCE))
    for row in packing.assemble_sequences(pieces).collect():
        assert len(row.ids) == 4 * lengths[row.sequence_id] == 4 * sum(part.length for part in row.parts)
    ordered = pieces.orderBy("sequence_id", "offset").collect()
    for a, b in zip(ordered, ordered[1:]):
        assert b.offset == (a.offset + a.length if a.sequence_id == b.sequence_id else 0)


def test_sequences_keep_the_asked_mixture(spark):
    import random
    rng = random.Random(2)
    rows = [(i, sentence(rng, 300), "abc"[i % 3] if i % 7 else None) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    source = {doc_id: name for doc_id, _, name in rows}
    for mixture in (None, {"a": 5, "b": 3, "c": 1, None: 1}):
        pieces = packing.pack_documents(docs, tokenizer_path(), mixture).collect()
        total, mixed = Counter(), defaultdict(Counter)
        for row in pieces:
            total[source[row.doc_id]] += row.length
            mixed[row.sequence_id][source[row.doc_id]] += row.length
        share = {k: (total if mixture is None else mixture)[k] / sum((total if mixture is None else mixture).values()) for k in total}
        # A sequence of the first half, before any queue runs dry.
        for sequence in range(len(mixed) // 4):
            for name, part in share.items():
                assert abs(mixed[sequence][name] - part * packing.SEQUENCE) <= 2 * packing.SLOT


def test_round_robin_resumes_anywhere():
    tokens, shares = np.array([9000, 700, 63, 0, 20000]), np.array([300_000, 20_000, 1, 1, 679_998])
    schedule = packing.Schedule(tokens, shares)
    # The same round-robin, served step by step with a deficit per queue.
    left, deficit, order = (tokens // packing.SLOT).tolist(), [0] * 5, []
    while sum(left):
        for queue in range(5):
            deficit[queue] += int(shares[queue]) * (packing.SEQUENCE // packing.SLOT)
            while deficit[queue] >= 1_000_000 and left[queue]:
                deficit[queue] -= 1_000_000
                left[queue] -= 1
                order.append(queue)
    slots, seen = [], Counter()
    for queue in order:
        slots.append((queue, seen[queue]))
        seen[queue] += 1
    queue, slot = np.array(slots).T
    assert schedule.slot_place(queue, slot).tolist() == list(range(len(slots)))
