"""Source differences and typical terms against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from citysafe.llm import source_divergence
from tests.llm.rows import odd_texts, sentence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int, docs int"


def plain_audit(rows):
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    result = set()
    for lang in {x for x, _ in groups}:
        kept = [t for t, n in seen[lang].items() if n >= 10]
        members = {s: {t: c[t] for t in kept} for (x, s), c in groups.items() if x == lang}
        total = {t: sum(c[t] for c in members.values()) for t in kept}

        def p(counts):
            return {t: 1 + 10**9 * (counts[t] + 2) // (sum(counts.values()) + 2 * len(kept)) for t in kept}

        freq, q = {s: p(c) for s, c in members.items()}, p(total)
        for s in members:
            pairs = [(-sum((freq[s][t] - freq[o][t]) ** 2 // (freq[s][t] + freq[o][t]) for t in kept), o.encode())
                     for o in members if o != s]
            terms = [(-((freq[s][t] - q[t]) ** 2 // (freq[s][t] + q[t])), t.encode())
                     for t in kept if members[s][t] and freq[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                result |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return result


def test_audit_equals_plain_counting(spark, monkeypatch):
    rng = random.Random(4)
    words = sentence(rng, 150).split()
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(words[: 60 + 30 * (i % 3)]) + rng.choice(["", ",", "É", "'s", "X1"]) for _ in range(rng.randint(1, 60)))
        rows.append((text.title() if i % 5 else text, rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "c", "É", None])))
    rows += [(text, "xx", "one") for text in odd_texts()] + [(None, "xx", "two"), ("1 2 3", "en", "empty"), ("few", "yy", "lone")]
    docs = spark.createDataFrame([(i, *row, "x", 1, 2) for i, row in enumerate(rows)], SCHEMA)
    want = plain_audit(rows)
    found = [tuple(row) for row in source_divergence.audit_sources(docs).collect()]
    assert len(found) == len(want) and set(found) == want


def test_empty_table(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_overlapping_runs_count_by_length():
    rng = np.random.default_rng(1)
    counts, repeats = np.sort(rng.integers(0, 4, (3, 500))), rng.integers(1, 9, 500)
    totals = (counts * repeats).sum(1).tolist()
    terms = int(repeats.sum())
    columns = source_divergence.RunColumns(counts, repeats, totals, terms)
    p = [[1 + 10**9 * (int(n) + 2) // (total + 2 * terms) for n in np.repeat(row, repeats)] for row, total in zip(counts, totals)]
    assert columns.difference(0, 2) == sum((x - y) ** 2 // (x + y) for x, y in zip(p[0], p[2]))
