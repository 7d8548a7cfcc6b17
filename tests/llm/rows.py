"""Small document tables that the tests build, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, first int, anchor long"


def sentence(rng, words):
    return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts):
    """A table of the texts, numbered from 0, with columns whose names clash with those that operators use inside."""
    rows = [(i, t, "en" if i % 3 else None, "s", None if t is None else len(t), "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=5):
    """Unrelated, copied, nearly copied, repetitive, very long, empty and missing texts."""
    rng = random.Random(seed)
    base = [sentence(rng, rng.randint(30, 120)) for _ in range(12)]
    shared = sentence(rng, 60)
    near = base[1].split(" ")
    near[len(near) // 2] = "changed"
    return [*base, base[0], base[0], " ".join(near), sentence(rng, 20) + " " + shared, shared + "\n" + sentence(rng, 30),
            "tick " * 150, "é日😀 " * 60, sentence(rng, 20_000), None, None, "", " \t\n", "one", "One two three", base[2] + " " + base[3]]
