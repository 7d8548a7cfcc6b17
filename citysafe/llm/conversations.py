"""Repair the turn structure of conversations at the least cost.

A conversation reads well if an optional system turn is followed by pairs of a
user and an assistant turn, or if nothing is left of it. Edits keep a row
(free), change its role to user or assistant (2), delete it (3) or insert an
empty user or assistant turn (2); a truncated row that stays costs 1 more.
Blank and repeated rows have to go.

What an edit may do depends only on each row's role and fault. So a
conversation is reduced to a signature, one letter per row. Distinct signatures
are sorted by their ends, which turns them into a shared automaton: a node per
distinct suffix. The cheapest way to go on is computed once per node and
grammar state for all conversations, and only the nodes of one signature are
held at a time. Every edit has its own letter and at most one sensible role,
so choosing the least letter among the cheapest edits gives the least audit.

Defined results: a null role or text is read as one space. Rows are taken by
turn, missing ones first; rows of one turn by role, by the text's first
``TIE_CHARACTERS`` characters and then by its digest. Roles count by their
first letter; an empty role never fits. Columns besides ``conv_id``, ``turn``,
``role`` and ``text`` are ignored; an empty table gives an empty result.

Memory doesn't grow with the texts of a conversation: they pass through in
order. A conversation costs one byte per row for its signature, and one for
its audit, which the result holds anyway.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysafe.session import scratch_path

TIE_CHARACTERS = 64
ROLES = "sua"  # first letters that the grammar knows; others can't stay as they are
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
CHANGE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
_FIRST_LETTER = ord("A")  # of signatures: role + 4 * fault, counted from here
# Grammar states: nothing yet, after system, after user, after assistant.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WANTED = "uuau"  # the role that an inserted or changed row takes in each state
_STEP = [_NEXT[state, role] for state, role in enumerate(_WANTED)]
_ENDS = (0, 3)
_NEVER = 1 << 60
_NAMES = {"u": "user", "a": "assistant"}
_BLANKS = " \t\n\v\f\r"


def _ordered(rows: DataFrame) -> DataFrame:
    """Add the keys that rows of a conversation are sorted by: ``place`` after the turn, and ``digest``."""
    text = F.col("text")
    return rows.withColumn("digest", F.unhex(F.sha2(text, 256))).withColumn(
        "place", F.concat("role", F.lit("\0"), F.left(text, F.lit(TIE_CHARACTERS))))


def _in_order(rows: DataFrame, opening: Column) -> DataFrame:
    """Bring each conversation together, its ``opening`` row first and the others in their order."""
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", ~opening, F.col("turn").asc_nulls_first(), "place", "digest")


def _filled(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def _opening_rows(conversations: DataFrame, like: DataFrame, **values: Column) -> DataFrame:
    """A row per conversation with the columns of ``like``, null where ``values`` has none."""
    given = {"conv_id": F.col("conv_id"), **values}
    return conversations.select(*[given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in like.dtypes])


def signatures(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's ``signature`` and ``gaps``, the turn numbers missing between its first and last.

    ``conversations`` names all ``conv_id`` values, also those without rows.
    """
    ending = F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1))
    fault = F.when(ending == "", BLANK).when(~ending.isin(*".!?"), TRUNCATED).otherwise(FINE)
    letter = F.instr(F.lit(ROLES), F.when(F.col("role") == "", "-").otherwise(F.left("role", F.lit(1))))
    slim = _ordered(rows).select("conv_id", F.col("turn").cast("long").alias("turn"), "place", "digest", "role",
                                 letter.alias("letter"), fault.alias("fault"))
    named = _opening_rows(conversations.select("conv_id").distinct(), slim, letter=F.lit(-1))
    # Both the groups of equal rows and the final order lie within a conversation: the rows move once.
    together = slim.unionByName(named).repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first()))
    fault = F.when((F.col("fault") != BLANK) & (nth > 1), DUPLICATE).otherwise(F.col("fault"))
    coded = together.withColumn("code", F.when(F.col("letter") >= 0, F.col("letter") + 4 * fault))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = letters = first = last = None
        turns = 0  # distinct ones, not counting missing ones

        def result() -> pa.RecordBatch:
            gaps = last - first + 1 - turns if turns else 0
            return pa.record_batch([pa.array([conv], batch.column(0).type), [letters.decode()], pa.array([gaps], pa.int64())],
                                   ["conv_id", "signature", "gaps"])

        for batch in batches:
            for key, turn, code in zip(*(column.to_pylist() for column in batch.columns)):
                if code is None:  # opens a conversation
                    if letters is not None:
                        yield result()
                    conv, letters, first, last, turns = key, bytearray(), None, None, 0
                    continue
                letters.append(_FIRST_LETTER + code)
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
        if letters is not None:
            yield result()

    kind = dict(conversations.dtypes)["conv_id"]
    return _in_order(coded, F.col("letter") < 0).select("conv_id", "turn", "code").mapInArrow(
        task, f"conv_id {kind}, signature string, gaps long")


class SuffixCosts:
    """Cheapest cost and first edit from each suffix of a signature and each grammar state.

    Signatures come sorted by their reversed letters. Then two neighbours
    share the nodes of their common end, and no other signature needs the rest.
    """

    def __init__(self) -> None:
        self._ending = ""
        end = [0 if state in _ENDS else _NEVER for state in range(4)]
        self._nodes = [self._with_inserts(end, [""] * 4)]  # node i: the last i letters

    @staticmethod
    def _with_inserts(cost: list[int], edit: list[str]) -> tuple[list[int], list[str]]:
        """Let a turn be inserted before going on; two inserts in a row lead back, so two rounds are enough."""
        cost, edit = list(cost), list(edit)
        for _ in range(2):
            for state in range(4):
                other = cost[_STEP[state]] + INSERT
                if other < cost[state] or (other == cost[state] and "I" < edit[state]):
                    cost[state], edit[state] = other, "I"
        return cost, edit

    def _before(self, letter: str) -> tuple[list[int], list[str]]:
        after = self._nodes[-1][0]
        fault, role = divmod(ord(letter) - _FIRST_LETTER, 4)
        cost, edit = [], []
        for state in range(4):
            choices = [(after[state] + DELETE, "D")]
            if fault in (FINE, TRUNCATED):
                extra = CUT_OFF * (fault == TRUNCATED)
                kept = _NEXT.get((state, ROLES[role - 1])) if role else None
                if kept is not None:
                    choices.append((after[kept] + extra, "K"))
                choices.append((after[_STEP[state]] + CHANGE + extra, "R"))
            least = min(choices)
            cost.append(least[0])
            edit.append(least[1])
        return self._with_inserts(cost, edit)

    def repair(self, signature: str) -> tuple[int, str]:
        """The least cost, and the edits' letters in order."""
        ending, shared = signature[::-1], 0
        for a, b in zip(ending, self._ending):
            if a != b:
                break
            shared += 1
        del self._nodes[shared + 1:]
        for letter in ending[shared:]:
            self._nodes.append(self._before(letter))
        self._ending = ending
        audit, state, node = [], 0, len(signature)
        while edit := self._nodes[node][1][state]:
            audit.append(edit)
            if edit == "K":
                role = ROLES[(ord(signature[len(signature) - node]) - _FIRST_LETTER) % 4 - 1]
                state = _NEXT[state, role]
            elif edit != "D":
                state = _STEP[state]
            node -= edit != "I"
        return self._nodes[-1][0][0], "".join(audit)


def repairs(signed: DataFrame) -> DataFrame:
    """Each distinct signature with its cheapest repair and its counts of faults and of misplaced neighbours."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = SuffixCosts()
        for batch in batches:
            found = batch.column(0).to_pylist()
            cost, audit = zip(*map(costs.repair, found)) if found else ((), ())
            yield pa.record_batch([batch.column(0), pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
                                  ["signature", "cost", "audit"])

    distinct = signed.select("signature").distinct()
    by_end = distinct.repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
    return by_end.mapInArrow(task, "signature string, cost long, audit string")


def _letters(fault: int) -> str:
    return "".join(chr(_FIRST_LETTER + 4 * fault + role) for role in range(4))


def _counts(signature: Column) -> dict[str, Column]:
    """Numbers of faults and of neighbours whose roles can't follow one another, from a signature."""
    def count(letters: str) -> Column:
        return (F.length(signature) - F.length(F.translate(signature, letters, ""))).cast("long")

    every = "".join(map(_letters, range(4)))
    roles = F.translate(signature, every, ("-" + ROLES) * 4)
    pairs = F.greatest(F.length(signature) - 1, F.lit(0))
    # Lookahead counts pairs that overlap.
    legal = F.regexp_count(roles, F.lit("[sa](?=u)|u(?=a)"))
    return {"blank": count(_letters(BLANK)), "duplicate": count(_letters(DUPLICATE)),
            "truncated": count(_letters(TRUNCATED)), "illegal": (pairs - legal).cast("long")}


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the edits made.

    ``conversations`` names conversations to report even if they have no rows.
    """
    filled = _filled(rows)
    path = scratch_path(rows.sparkSession, "signatures")
    signatures(filled, rows if conversations is None else conversations).write.parquet(path)
    signed = rows.sparkSession.read.parquet(path)
    return signed.join(repairs(signed), "signature").select(
        "conv_id", "gaps", *[c.alias(name) for name, c in _counts(F.col("signature")).items()], "cost", "audit")


class TurnEditor:
    """Apply an audit's edits to the rows of a conversation and digest what results."""

    def __init__(self, audit: str):
        self._audit, self._at, self._state = audit, 0, 0
        self._lines, self._digest = 0, hashlib.sha256()

    def _write(self, role: str, text: str) -> None:
        self._digest.update(("\n" * (self._lines > 0) + f"{role}:{text}").encode())
        self._lines += 1

    def _insert(self) -> None:
        while self._audit[self._at: self._at + 1] == "I":
            self._write(_NAMES[_WANTED[self._state]], "")
            self._state, self._at = _STEP[self._state], self._at + 1

    def row(self, role: str, text: str) -> None:
        self._insert()
        edit, self._at = self._audit[self._at], self._at + 1
        if edit == "K":
            self._write(role, text)
            self._state = _NEXT[self._state, role[0]]
        elif edit == "R":
            self._write(_NAMES[_WANTED[self._state]], text)
            self._state = _STEP[self._state]

    def finish(self) -> str:
        self._insert()
        return self._digest.hexdigest()


def repaired_turns(rows: DataFrame, repaired: DataFrame) -> DataFrame:
    """``repaired`` with ``repaired_sha256``: the digest of its turns after the edits, as lines of ``role:text``."""
    texts = _ordered(_filled(rows)).withColumn("audit", F.lit(None).cast("string"))
    opening = _opening_rows(repaired, texts, audit=F.col("audit"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = editor = None
        for batch in batches:
            done = []
            for key, role, text, audit in zip(*(column.to_pylist() for column in batch.columns)):
                if audit is None:
                    editor.row(role, text)
                    continue
                if editor:
                    done.append((conv, editor.finish()))
                conv, editor = key, TurnEditor(audit)
            keys, digests = zip(*done) if done else ((), ())
            yield pa.record_batch([pa.array(keys, batch.column(0).type), pa.array(digests, pa.string())],
                                  ["conv_id", "repaired_sha256"])
        if editor:
            yield pa.record_batch([pa.array([conv], batch.column(0).type), [editor.finish()]], ["conv_id", "repaired_sha256"])

    together = _in_order(texts.unionByName(opening), F.col("audit").isNotNull())
    kind = dict(repaired.dtypes)["conv_id"]
    hashed = together.select("conv_id", "role", "text", "audit").mapInArrow(task, f"conv_id {kind}, repaired_sha256 string")
    return repaired.join(hashed, "conv_id")
