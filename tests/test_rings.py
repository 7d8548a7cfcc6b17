"""Ring text rewriting, number parsing and malformed-ring reasons."""

import pytest
from pyspark.sql import functions as F

from citysafe.functions.rings import ring_problem, ring_to_coordinates, ring_to_numbers

CASES = [
    ("1;2;3.50;4", "[[[[1,2],[3.50,4]]]]", [[[[1.0, 2.0], [3.5, 4.0]]]], None),
    ("1;2;", "[[[[1,2]]]]", [[[[1.0, 2.0]]]], None),
    ("1; 2", "[[[[1, 2]]]]", [[[[1.0, 2.0]]]], None),
    ("a;b", "[[[[a,b]]]]", None, "not_number"),
    ("1;2;3", None, None, "odd"),
    ("", None, None, "empty"),
    (None, None, None, "null"),
    (";", None, None, "empty"),
    ("1;;2;3", "[[[[1,],[2,3]]]]", None, "not_number"),
    ("-71.5;41.25;;;", "[[[[-71.5,41.25]]]]", [[[[-71.5, 41.25]]]], None),
]


@pytest.fixture(scope="module")
def rewritten(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    rows = df.select("t", ring_to_coordinates(F.col("t")).alias("c"),
                     ring_to_numbers(F.col("t")).alias("n"),
                     ring_problem(F.col("t")).alias("p")).collect()
    return {r["t"]: r for r in rows}


@pytest.mark.parametrize("text,text_out,numbers,problem", CASES)
def test_ring_case(rewritten, text, text_out, numbers, problem):
    row = rewritten[text]
    assert row["c"] == text_out
    assert row["n"] == numbers
    assert row["p"] == problem


def test_long_ring_is_linear(spark):
    n = 20000
    text = ";".join(str(i) for i in range(n))
    row = spark.createDataFrame([(text,)], "t string").select(
        ring_to_coordinates(F.col("t")).alias("c"), ring_to_numbers(F.col("t")).alias("n")).first()
    assert row["c"].count("],[") == n // 2 - 1
    assert len(row["n"][0][0]) == n // 2
