"""Boundary ring text: ``x;y;x;y;...`` to nested JSON arrays.

A ring exported by a mapping tool is one text of semicolon-separated
coordinates, longitude first. The map layer needs it as the coordinates of
a one-ring MultiPolygon, ``[[[[x1,y1],[x2,y2],...]]]``. Tokens are paired in
order and copied verbatim: no axis swap, no ring closing, no number check.
Trailing semicolons are removed first; a NULL text or one with zero or an
odd number of tokens has no ring (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citysafe.functions.numbers import DOUBLE_PATTERN


def ring_tokens(text: Column) -> Column:
    """The ring's tokens: trailing ';' removed, split on ';', blanks kept."""
    stripped = F.regexp_replace(text, r";+$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ";"))


def _has_pairs(tokens: Column) -> Column:
    n = F.size(tokens)
    return (n > 0) & (n % 2 == 0)


def ring_to_coordinates(text: Column) -> Column:
    """Ring text to ``[[[[t1,t2],[t3,t4],...]]]`` text, tokens copied verbatim.

    Each token is decorated by its position alone (opening bracket before an
    even token, closing bracket after an odd one), so the token array is
    built once per row and never indexed from inside the lambda.
    """
    tokens = ring_tokens(text)
    pieces = F.transform(tokens, lambda t, i: (
        F.when(i == 0, F.concat(F.lit("["), t, F.lit(",")))
        .when(i % 2 == 0, F.concat(F.lit(",["), t, F.lit(",")))
        .otherwise(F.concat(t, F.lit("]")))))
    body = F.concat(F.lit("[[["), F.array_join(pieces, ""), F.lit("]]]"))
    return F.when(text.isNotNull() & _has_pairs(tokens), body)


def _number(token: Column) -> Column:
    t = F.trim(token)
    return F.when(t.rlike(DOUBLE_PATTERN), t.cast("double"))


def ring_to_numbers(text: Column) -> Column:
    """Ring text to ``array<array<array<array<double>>>>``.

    NULL when the ring is NULL or any token is not a decimal number; blanks
    around a token are allowed, as a JSON parser would allow them.
    """
    tokens = ring_tokens(text)
    numbers = F.transform(tokens, _number)
    xs = F.filter(numbers, lambda v, i: i % 2 == 0)
    ys = F.filter(numbers, lambda v, i: i % 2 == 1)
    points = F.zip_with(xs, ys, lambda x, y: F.array(x, y))
    all_numeric = F.forall(numbers, lambda v: v.isNotNull())
    return F.when(text.isNotNull() & _has_pairs(tokens) & all_numeric,
                  F.array(F.array(points)))


def coordinates_to_numbers(coordinates: Column) -> Column:
    """``[[[[t1,t2],[t3,t4],...]]]`` text to numbers, with the number rule of ``ring_to_numbers``.

    NULL when any token is not a decimal number.
    """
    inner = F.regexp_extract(coordinates, r"(?s)\A\[\[\[\[(.*)\]\]\]\]\z", 1)
    points = F.transform(F.split(inner, r"\],\["), lambda p: F.transform(F.split(p, ","), _number))
    good = F.forall(points, lambda p: (F.size(p) == 2) & F.forall(p, lambda v: v.isNotNull()))
    return F.when(good, F.array(F.array(points)))


def ring_problem(text: Column) -> Column:
    """Why a ring cannot become numbers: null, empty, odd, not_number; else NULL."""
    tokens = F.transform(ring_tokens(text), lambda t: F.trim(t))
    n = F.size(tokens)
    return (F.when(text.isNull(), F.lit("null"))
            .when(n == 0, F.lit("empty"))
            .when(n % 2 == 1, F.lit("odd"))
            .when(~F.forall(tokens, lambda t: t.rlike(DOUBLE_PATTERN)), F.lit("not_number")))
