"""Learned scorers on held-out rows of made-up text, and the rules against plain counting."""

import math
import random
import re
from collections import Counter, defaultdict

from citysafe.llm import kneser_ney, language_id, quality_rules, toxicity
from tests.llm.rows import documents, odd_texts, sentence


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_toxic_words_are_learned(spark):
    # The insult is made up for the test.
    rng = random.Random(1)
    texts = [sentence(rng, 40) + (" grumblefink " if i % 4 == 0 else " ") + sentence(rng, 40) for i in range(400)]
    texts += [None, "", "grumblefink"]
    docs = documents(spark, texts)
    model = toxicity.fit(docs, _labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(300)] + [(0, None, None)]))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert got[400] == got[401] < 0.3 < got[402]
    few = toxicity.fit(docs, _labels(spark, [(0, 1, 1), (1, 1, 0), (2, 1, 0)]))
    assert {0 < r.score < 1 for r in toxicity.score(docs, few).collect()} == {True}
    empty = toxicity.fit(docs, _labels(spark, []))
    assert {r.score for r in toxicity.score(docs, empty).collect()} == {0.0}


def test_languages_are_told_apart(spark):
    rng = random.Random(2)

    def made_up(letters):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))

    texts = [made_up("abcdefg" if i % 2 else "тлкмнио") for i in range(60)]
    train = spark.createDataFrame([(t, "xx" if i % 2 else "yy") for i, t in enumerate(texts[:40])] + [(None, "xx"), ("b", None)],
                                  "text string, lang string")
    got = {r.doc_id: r for r in language_id.predict(documents(spark, [*texts, None, "", "12 !?"]), language_id.fit(train)).collect()}
    assert all(got[i].lang_pred == ("xx" if i % 2 else "yy") and 0 < got[i].score <= 1 for i in range(40, 60))
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (60, 61, 62))
    nothing = language_id.predict(documents(spark, ["abc"]), language_id.fit(train.where("false")))
    assert nothing.first().lang_pred == "und"


def test_text_unlike_the_trusted_one_is_rejected(spark):
    rng = random.Random(3)
    texts = [sentence(rng, 60) for _ in range(60)] + ["#%&$ QX" * 40, None, "", "#%&"]
    got = {r.doc_id: r for r in kneser_ney.judge_quality(documents(spark, texts), _labels(spark, [(i, 1, 0) for i in range(40)])).collect()}
    assert [i for i, r in got.items() if not r.kept] == [60] and len(got) == len(texts)
    assert got[61].perplexity is None
    assert kneser_ney.judge_quality(documents(spark, texts), _labels(spark, [])).where("not kept").count() == 0


def test_text_a_little_worse_than_the_trusted_one_is_rejected(spark):
    # The texts are made up for the test; in the poor ones every sixth word or so is none of the vocabulary.
    rng = random.Random(6)
    vocabulary = sentence(rng, 400).split(" ")
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(120)]
    texts += [" ".join(sentence(rng, 1) if rng.random() < 0.15 else rng.choice(vocabulary) for _ in range(200)) for _ in range(6)]
    got = {r.doc_id: r for r in kneser_ney.judge_quality(documents(spark, texts), _labels(spark, [(i, 1, 0) for i in range(100)])).collect()}
    assert [i for i, r in sorted(got.items()) if not r.kept] == list(range(120, 126))


def test_probabilities_after_a_context_add_up_to_one(spark):
    seen = spark.createDataFrame([((97 << 24) | (98 << 16) | (99 << 8) | c, n) for c, n in ((97, 3), (98, 1), (99, 2), (100, 1))]
                                 + [((98 << 24) | (98 << 16) | (99 << 8) | 97, 1)], "gram long, n long")
    every = spark.createDataFrame([((97 << 24) | (98 << 16) | (99 << 8) | c, 0) for c in range(256)], "gram long, n long")
    counts = seen.unionByName(every).groupBy("gram").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n")
    rows = kneser_ney.gram_probabilities(counts).where((97 << 16 | 98 << 8 | 99) == kneser_ney.F.shiftright("gram", 8))
    assert abs(rows.selectExpr("sum(exp(logp)) AS p").first().p - 1) < 1e-9


def _plain_perplexity(text, trusted, order=4):
    """Interpolated modified Kneser-Ney over bytes, computed level by level from dictionaries."""
    def grams(x):
        x = bytes(order - 1) + x.encode()
        return [x[i: i + order] for i in range(len(x) - order + 1)]

    level, levels = Counter(g for x in trusted for g in grams(x)), []
    while True:
        n = [sum(c == i for c in level.values()) for i in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
        cut = [i - (i + 1) * y * n[i + 1] / n[i] if n[i] else 0 for i in (1, 2, 3)]
        cut = [c if c > 0 else i / 2 for i, c in enumerate(cut, 1)]
        total, left = Counter(), Counter()
        for g, c in level.items():
            total[g[:-1]] += c
            left[g[:-1]] += min(c, cut[min(c, 3) - 1])
        levels.append((level, cut, total, left))
        if len(next(iter(level))) == 1:
            break
        level = Counter(g[1:] for g in level)
    logs = 0
    for gram in grams(text):
        p = 1 / 256
        for length, (level, cut, total, left) in enumerate(reversed(levels), 1):
            g = gram[-length:]
            if total[g[:-1]]:
                c = level[g]
                p = (c - min(c, cut[min(c, 3) - 1]) if c else 0) / total[g[:-1]] + left[g[:-1]] / total[g[:-1]] * p
        logs += math.log(p)
    return math.exp(-logs / len(text.encode()))


def test_perplexities_equal_a_plain_computation(spark):
    rng = random.Random(9)
    texts = [sentence(rng, rng.randint(1, 80)) for _ in range(30)] + ["é日 q", "zz", sentence(rng, 3000)]
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    got = {r.doc_id: r.perplexity for r in kneser_ney.perplexities(documents(spark, texts), trusted).collect()}
    for i in range(20, len(texts)):  # a model never scores the texts that it has learned from
        assert abs(got[i] / _plain_perplexity(texts[i], texts[:20]) - 1) < 1e-4


def test_rule_statistics_equal_plain_counts(spark):
    texts = odd_texts()[:19] + odd_texts()[20:] + ["a b\nc\na b\n \n \n#1 $2\x0b|"]
    got = {r.doc_id: r for r in quality_rules.judge_rules(documents(spark, texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^ \t-\r]+", text)
        places, again = defaultdict(list), set()
        for at in range(len(words) - 7):
            places[tuple(words[at: at + 8])].append(at)
        for at in (a for found in places.values() if len(found) > 1 for a in found):
            again.update(range(at, at + 8))
        lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        assert tuple(got[i])[1:7] == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                                      len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and got[i].kept)
    assert quality_rules.judge_rules(documents(spark, [])).count() == 0


def test_fragments_without_common_words_are_rejected(spark):
    # The texts and table fragments are made up for the test.
    rng = random.Random(4)
    common = ["the", "of", "and", "to", "in", "is", "it", "for", "as", "was", "on", "at"]
    texts = [" ".join(rng.choice(common) if rng.random() < 0.4 else sentence(rng, 1) for _ in range(150)) for _ in range(90)]
    texts += [sentence(rng, 150).replace(" ", " | ") for _ in range(6)]
    got = {r.doc_id: r for r in quality_rules.judge_rules(documents(spark, texts)).collect()}
    assert not any(r.base_failed for r in got.values())
    assert [i for i, r in sorted(got.items()) if not r.kept] == list(range(90, 96))
    assert all(r.character_distance < quality_rules.MAX_CHARACTER_DISTANCE and r.word_distance < 0.6 for r in got.values())
