"""Both passage removers against a listing of all windows."""

import re

import pytest

from citysafe.llm.seed_extend import remove_passages
from citysafe.llm.suffix_index import remove_repeats, whole_characters
from tests.llm.rows import documents, odd_texts

WORD = re.compile(r"[^ \t-\r]+")


def _covered(sequences, window, earlier_only):
    """Per sequence, whether each unit lies in a window that starts elsewhere (or in an earlier sequence)."""
    places = {}
    for i, units in enumerate(sequences):
        for at in range(len(units) - window + 1):
            places.setdefault(tuple(units[at: at + window]), []).append(i)
    out = []
    for i, units in enumerate(sequences):
        gone = [False] * len(units)
        for at in range(len(units) - window + 1):
            found = places[tuple(units[at: at + window])]
            if found[0] < i if earlier_only else len(found) > 1:
                gone[at: at + window] = [True] * window
        out.append(gone)
    return out


def test_words_known_from_earlier_documents_go(spark):
    texts = odd_texts()
    words = [WORD.findall(t or "") for t in texts]
    gone = _covered(words, 13, earlier_only=True)
    got = {r.doc_id: r for r in remove_passages(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(words):
        assert (got[i].n_words, got[i].n_removed) == (len(own), sum(gone[i]))
        assert got[i].kept == " ".join(w for w, g in zip(own, gone[i]) if not g)


@pytest.mark.parametrize("earlier_only", [False, True])
def test_repeated_bytes_go(spark, earlier_only):
    texts = odd_texts()
    data = [(t or "").encode() for t in texts]
    gone = _covered(data, 60, earlier_only)
    cut = remove_repeats(documents(spark, texts), window=60, seed=20, batches=4, earlier_only=earlier_only, columns=("lang",))
    got = {r.doc_id: r for r in cut.collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(data):
        assert (got[i].n_bytes, got[i].n_removed) == (len(own), sum(gone[i]))
        assert got[i].n_spans == sum(g and (at == 0 or not gone[i][at - 1]) for at, g in enumerate(gone[i]))
        assert bytes(got[i].kept) == bytes(b for b, g in zip(own, gone[i]) if not g)
        assert got[i].lang == ("en" if i % 3 else None)


def test_cut_characters_are_left_out(spark):
    data = "aé日😀z".encode()
    parts = [data[i:j] for i in range(len(data)) for j in range(i, len(data) + 1)]
    rows = spark.createDataFrame([(p,) for p in parts], "b binary").select("b", whole_characters("b").alias("t")).collect()
    assert all(r.t == bytes(r.b).decode("utf-8", "ignore") for r in rows)


def test_empty_tables(spark):
    assert remove_passages(documents(spark, [])).count() == 0
    assert remove_repeats(documents(spark, [])).count() == 0
