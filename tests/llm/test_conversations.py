"""Cheapest repairs against a search over all edits, for conversations made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from citysafe.llm import conversations
from citysafe.llm.conversations import repair_conversations, repaired_turns

ROLES = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
TEXTS = ["Yes.", "Why?", "No!", "cut", "half a", "", " \t\n", None, "Fine. \n", "é.", "x" * 50_000 + "."]
SCHEMA = "conv_id long, turn int, role string, text string, signature string"


def plain_repair(rows):
    """Search all edits from the start, cheapest first and then least audit."""
    rows = sorted([(turn, role or "" if role is not None else " ", " " if text is None else text) for turn, role, text in rows],
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2][:64], hashlib.sha256(r[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if at == len(rows) and state in ("", "a"):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in ("user", "assistant"):
            if role[0] in after[state]:
                heapq.heappush(heap, (cost + 2, audit + "I", at, role[0], (*lines, f"{role}:")))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, lines))
        if faults[at] in ("", "truncated"):
            extra = faults[at] == "truncated"
            if role[:1] in after[state]:
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))
            for new in ("user", "assistant"):
                if new[0] in after[state]:
                    heapq.heappush(heap, (cost + extra + 2, audit + "R", at + 1, new[0], (*lines, f"{new}:{text}")))
    turns = [r[0] for r in rows if r[0] is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return {"gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, "illegal": illegal, "cost": cost, "audit": audit,
            **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
            "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


@pytest.mark.parametrize("longest,many", [(6, 400), (60, 25)])
def test_repairs_equal_a_plain_search(spark, longest, many):
    rng, talks = random.Random(longest), {}
    for i in range(many):
        n = rng.randint(1, longest)
        talks[i] = [(rng.choice([None, *range(-2, n)]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(n)]
    rows = spark.createDataFrame([(i, *row, "x") for i, talk in talks.items() for row in talk], SCHEMA)
    every = spark.createDataFrame([(i,) for i in [*talks, -7]], "conv_id long")
    repaired = repair_conversations(rows, every)
    got = {row.conv_id: row.asDict() for row in repaired_turns(rows, repaired).collect()}
    assert len(got) == many + 1
    for i in got:
        assert got[i] == {"conv_id": i, **plain_repair(talks.get(i, []))}
        assert re.fullmatch("[KRDI]*", got[i]["audit"])


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repaired_turns(none, repair_conversations(none)).count() == 0


def test_nodes_are_shared_between_signatures():
    costs, made = conversations.SuffixCosts(), []
    before = costs._before
    costs._before = lambda letter: made.append(letter) or before(letter)
    texts = ["BCBC", "ABCBC", "CBCBC", "CBCBC", "BB"]
    for text in sorted(texts, key=lambda x: x[::-1]):
        costs.repair(text)
    assert len(made) == len({t[i:] for t in texts for i in range(len(t))})
