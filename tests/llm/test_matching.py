"""Near-duplicate classes and benchmark search against plain set and list comparisons."""

import random
import re

import numpy as np
import pytest

from citysafe.llm.phrase_index import benchmark_hits, build_index, find_phrases, phrases
from citysafe.llm.sketch_join import parity_sketch, similarity_classes
from citysafe.llm.textblocks import mix
from tests.llm.rows import documents, odd_texts, sentence

BENCH = "item_id long, text string, doc_id string"


def _classes(texts, words, percent):
    sets = []
    for text in texts:
        own = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets.append({tuple(own[i: i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    least = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b) and least[i] != least[j]:
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    return {i: (len(s), least[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("words,percent", [(5, 80), (4, 85), (2, 50)])
def test_classes_equal_comparing_all_pairs(spark, words, percent):
    rng, texts = random.Random(words), odd_texts()
    for size in (8, 40, 150):  # families whose members drift apart step by step
        own = sentence(rng, size).split(" ")
        for _ in range(12):
            own[rng.randrange(size)] = sentence(rng, 1)
            texts.append(" ".join(own))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_classes(documents(spark, texts), words, percent).collect()}
    assert got == _classes(texts, words, percent)


def test_benchmark_words_are_counted(spark):
    texts = odd_texts()
    item, short = " ".join(texts[3].split(" ")[5:25]), "One TWO three"
    items = spark.createDataFrame([(7, item, "x"), (7, item, "x"), (9, short, "y"), (10, None, "z"), (11, "", "z")], BENCH)
    got = {r.doc_id: r for r in benchmark_hits(documents(spark, texts), items).collect()}
    assert len(got) == len(texts)
    hit = {i: (r.n_hit, r["items"]) for i, r in got.items() if r.n_hit}
    assert hit == {3: (20, ["7"]), 25: (3, ["9"]), 26: (20, ["7"])}
    assert got[20].n_words == 0 and got[3].n_words == len(texts[3].split(" "))


def test_near_phrases_allow_a_few_places(spark, scratch):
    docs = documents(spark, ["alpha beta gamma delta", "alpha beta so gamma delta", "delta gamma beta alpha"])
    wanted = phrases(spark.createDataFrame([(1, "alpha beta gamma delta", "")], BENCH))
    index = build_index(docs, f"{scratch}/index")
    assert {r.doc_id for r in find_phrases(index, wanted).collect()} == {0}
    assert {r.doc_id for r in find_phrases(index, wanted, slop=1).collect()} == {0, 1}


def test_empty_tables(spark):
    none = documents(spark, [])
    assert similarity_classes(none).count() == 0
    assert benchmark_hits(none, spark.createDataFrame([], BENCH)).count() == 0
    assert benchmark_hits(documents(spark, ["a b", None]), spark.createDataFrame([], BENCH)).where("n_hit = 0").count() == 2


def test_sketches_differ_in_no_more_bits_than_sets_in_members():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 63, 900, dtype=np.uint64)
    for common, more in ((0, 1), (0, 400), (300, 0), (300, 7), (500, 200)):
        one, other = pool[:common + more], np.append(pool[:common], pool[common + more:common + 2 * more])
        bits = [parity_sketch(mix(x)) for x in (one, other)]
        assert sum(int(x).bit_count() for x in (bits[0] ^ bits[1]).view(np.uint64)) <= 2 * more
