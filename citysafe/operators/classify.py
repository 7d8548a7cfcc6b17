"""Quantile classes of the ZIP score, for choropleth maps.

Class bounds are the sample quantiles at p = i/k, i = 1..k, by linear
interpolation between order statistics (position (N-1)p in the sorted
values). Equal bounds merge, upper bounds are inclusive, and a feature's
class is the number of bounds strictly below its score (0-based); a NULL
score has no class.

The exact bounds hold the values in memory inside one aggregate, which
suits per-ring rows (hundreds to thousands). ``approx_quantile_breaks``
uses a mergeable sketch instead and works for any input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _probabilities(k: int) -> list[float]:
    return [i / k for i in range(1, k + 1)]


def break_array(values: DataFrame, value_col: str = "Safety_Score", k: int = 10) -> DataFrame:
    """One row, one column ``breaks``: the distinct ascending class bounds."""
    v = F.col(value_col)
    return (values.where(v.isNotNull())
            .agg(F.array_distinct(F.percentile(v, _probabilities(k))).alias("breaks")))


def quantile_breaks(values: DataFrame, value_col: str = "Safety_Score", k: int = 10) -> DataFrame:
    """One row per distinct bound: ``class`` (0-based) and ``upper``."""
    return (break_array(values, value_col, k)
            .select(F.posexplode("breaks").alias("class", "upper"))
            .select(F.col("class").cast("int"), "upper"))


def class_of(value: Column, breaks: Column) -> Column:
    """Number of bounds strictly below ``value``; NULL for a NULL value.

    The value is merged into the sorted, distinct bounds; its 1-based
    position there, less one, counts the bounds below it. No lambda is
    needed, so ``breaks`` may be a scalar subquery.
    """
    merged = F.sort_array(F.array_union(breaks, F.array(value)))
    # Scores computed again may differ in the last digit and so exceed the last bound.
    return F.when(value.isNotNull(), F.least(F.array_position(merged, value), F.size(breaks)) - 1)


def quantile_classes(values: DataFrame, value_col: str = "Safety_Score", k: int = 10) -> DataFrame:
    """``values`` with a ``class`` column.

    The bounds are computed once, as a scalar subquery, and every row is
    classified against them without a join.
    """
    breaks = break_array(values, value_col, k).scalar()
    return values.withColumn("class", class_of(F.col(value_col), breaks).cast("int"))


def class_legend(values: DataFrame, value_col: str = "Safety_Score", k: int = 10) -> DataFrame:
    """Score range of each class: lower is the previous bound, or the least value."""
    v = F.col(value_col)
    summary = (values.where(v.isNotNull())
               .agg(F.array_distinct(F.percentile(v, _probabilities(k))).alias("breaks"),
                    F.min(v).alias("_least")))
    exploded = summary.select("breaks", "_least", F.posexplode("breaks").alias("class", "upper"))
    lower = F.when(F.col("class") == 0, F.col("_least")).otherwise(
        F.element_at(F.col("breaks"), F.col("class")))
    return exploded.select(F.col("class").cast("int"), lower.alias("lower"), "upper")


def approx_quantile_breaks(values: DataFrame, value_col: str = "Safety_Score", k: int = 10,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate bounds from a mergeable sketch; equal bounds are kept.

    With the default accuracy the rank error is at most N / 10000.
    """
    v = F.col(value_col)
    approx = (values.where(v.isNotNull())
              .agg(F.percentile_approx(v, _probabilities(k), accuracy).alias("breaks")))
    return (approx.select(F.posexplode("breaks").alias("class", "upper"))
            .select(F.col("class").cast("int"), "upper"))
