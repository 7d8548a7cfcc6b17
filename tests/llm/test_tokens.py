"""Encoding against the public tokenizer libraries, and exact round trips."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from citysafe.llm import bpe
from citysafe.llm.elias_fano import EliasFano
from citysafe.llm.pieces import SPLIT_PATTERN
from citysafe.llm.token_files import END_ID, TOKENIZER_FILE, read_token_files, write_token_files
from tests.llm.rows import documents, odd_texts

TEXTS = [*odd_texts(), "aaaaaaa aaaa", "don't 'tis ''s  x\n\n y\t ", "<|endoftext|> naïve ½ ² 日本語", "\x00\x01 \x7f"]


def test_ids_and_bytes_match_tiktoken(spark):
    with open(bpe.ranks_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_documents(documents(spark, TEXTS), bpe.ranks_path())
    rows = bpe.decode_documents(encoded, bpe.ranks_path()).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_token_files_give_back_every_document(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    write_token_files(documents(spark, TEXTS), path, scratch + "/files")
    start = 0
    for i, row in enumerate(read_token_files(spark, scratch + "/files").orderBy("doc_id").collect()):
        ids = [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, END_ID]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)
    write_token_files(documents(spark, []), path, scratch + "/none")
    assert read_token_files(spark, scratch + "/none").count() == 0


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], list(range(0, 9000, 3)), [1, 1, 2**40, 2**40]])
def test_boundaries_survive_coding(values):
    coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
    assert coded.values().tolist() == values == [coded[i] for i in range(len(values))]
