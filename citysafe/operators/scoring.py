"""ZIP safety scores from category-by-ZIP incident counts.

Notation: x(c, z) is the number of incidents of category c in ZIP z; only
observed pairs exist (absent cells are not zeros). lo(c) and hi(c) are the
least and greatest observed x(c, .). Every taxonomy row of category c
contributes one term, so a category with m(c) rows counts m(c) times:

    n(c, z)  = (x - lo) / (hi - lo), NULL when hi = lo
    score(z) = 100 * (1 - SUM n * Weight/10 / COUNT(*))

over the (cell, taxonomy row) terms of z. NULL terms are skipped by the sum
but counted by the divisor; a ZIP whose terms are all NULL scores NULL.

Scale: the only work that grows with the data is the first aggregation, a
partial (map-side) count per (category, ZIP). Everything after it runs on
at most categories x ZIPs rows, so hot categories or ZIPs cost nothing
extra, and the planner broadcasts the taxonomy side of every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def cell_counts(incidents: DataFrame, by: tuple[str, ...] = (), area: str = "ZIPCode") -> DataFrame:
    """Incidents per (category, ZIP), observed pairs only, repeats counted.

    ``by`` names extra grouping columns (for example a month) that split
    the whole computation into independent slices; ``area`` names the
    column of the scored area (the ZIP by default).
    """
    return (incidents.groupBy(*by, "crimeID", area)
            .agg(F.count(F.lit(1)).alias("X_n_i"))
            .select(*by, "crimeID", area, "X_n_i"))


def with_bounds(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add each category's least and greatest cell count to its cells."""
    per_category = Window.partitionBy(*by, "crimeID")
    return (cells.withColumn("min_X_n", F.min("X_n_i").over(per_category))
            .withColumn("max_X_n", F.max("X_n_i").over(per_category)))


def category_bounds(cells: DataFrame) -> DataFrame:
    """Least and greatest per-ZIP count of each category."""
    return (cells.groupBy("crimeID")
            .agg(F.min("X_n_i").alias("min_X_n"), F.max("X_n_i").alias("max_X_n")))


def normalize(x, lo, hi):
    """Position of x in [lo, hi]; NULL (never an error) when hi = lo."""
    return F.try_divide((x - lo).cast("double"), (hi - lo).cast("double"))


def normalized_cells(cells: DataFrame) -> DataFrame:
    bounded = with_bounds(cells)
    return bounded.select("crimeID", "ZIPCode", "X_n_i",
                          normalize(F.col("X_n_i"), F.col("min_X_n"), F.col("max_X_n")).alias("norm"))


def zero_range_categories(cells: DataFrame) -> DataFrame:
    """Categories whose cells all hold the same count, so their terms are NULL."""
    return (cells.groupBy("crimeID")
            .agg(F.count(F.lit(1)).alias("cells"), F.min("X_n_i").alias("lo"),
                 F.max("X_n_i").alias("hi"))
            .where(F.col("lo") == F.col("hi"))
            .select("crimeID", "cells", F.col("lo").alias("X_n_i")))


def scaled_weights(taxonomy: DataFrame) -> DataFrame:
    """Each taxonomy row's severity as a fraction: Weight / 10 (true division)."""
    return taxonomy.select("crimeID", "newID", (F.col("Weight") / F.lit(10)).alias("Weight"))


def distinct_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """One row per category: distinct (newID, newType, Weight).

    A category whose rows disagree on label or weight would still have two
    rows here; the job then fails instead of silently picking one.
    """
    cats = taxonomy.select("newID", "newType", "Weight").distinct()
    dup = F.count(F.lit(1)).over(Window.partitionBy("newID"))
    checked = cats.withColumn("_n", dup)
    return (checked.withColumn(
        "newID", F.when(F.col("_n") == 1, F.col("newID"))
        .otherwise(F.raise_error(F.concat(F.lit("category id repeats after de-duplication: "),
                                          F.col("newID").cast("string")))).cast("int"))
            .drop("_n"))


def score_terms(cells: DataFrame, taxonomy: DataFrame, fanout: bool = True,
                by: tuple[str, ...] = (), area: str = "ZIPCode") -> DataFrame:
    """One row per (observed cell, taxonomy row of its category).

    ``fanout=True`` pairs each cell with every taxonomy row of its category,
    as the published scores do. ``fanout=False`` uses one row per category.
    """
    tax = taxonomy if fanout else distinct_taxonomy(taxonomy)
    weights = tax.select(F.col("newID"), (F.col("Weight") / F.lit(10)).alias("Weight"))
    bounded = with_bounds(cells, by)
    return (bounded.join(weights, bounded["crimeID"] == weights["newID"], "inner")
            .select(*by, "crimeID", "Weight", "X_n_i", "max_X_n", "min_X_n", area))


def scores_from_terms(terms: DataFrame, by: tuple[str, ...] = (), area: str = "ZIPCode") -> DataFrame:
    norm = normalize(F.col("X_n_i"), F.col("min_X_n"), F.col("max_X_n"))
    score = (F.lit(1.0) - F.sum(norm * F.col("Weight")) / F.count(F.lit(1))) * F.lit(100.0)
    return terms.groupBy(*by, area).agg(score.alias("Safety_Score"))


def scores_from_cells(cells: DataFrame, taxonomy: DataFrame, fanout: bool = True,
                      by: tuple[str, ...] = (), area: str = "ZIPCode") -> DataFrame:
    """Scores from already counted cells (``crimeID``, area, ``X_n_i``)."""
    return scores_from_terms(score_terms(cells, taxonomy, fanout, by, area), by, area)


def area_scores(incidents: DataFrame, taxonomy: DataFrame, fanout: bool = True,
                by: tuple[str, ...] = (), area: str = "ZIPCode") -> DataFrame:
    """Safety score 0-100 per ZIP (higher is safer), ZIP 0 and unknown ZIPs included.

    ``area`` may name another area column, such as a precinct.
    """
    return scores_from_cells(cell_counts(incidents, by, area), taxonomy, fanout, by, area)


def attach_areas(scores: DataFrame, areas: DataFrame) -> DataFrame:
    """Add centroid and names to each scored ZIP; ZIPs without an areas row drop."""
    dims = areas.select("ZIPCode", "Latitude", "Longitude", "Neighborhood", "Borough")
    return scores.join(dims, "ZIPCode", "inner").select(
        "ZIPCode", "Safety_Score", "Latitude", "Longitude", "Neighborhood", "Borough")


def rank_scores(scores: DataFrame) -> DataFrame:
    """Add ``position``: 1-based rank, safest first, NULL last, ties by ZIP.

    Scores are one row per ZIP, a bounded set, so the global numbering
    window runs in a single task without harm.
    """
    order = Window.orderBy(F.col("Safety_Score").desc_nulls_last(), F.col("ZIPCode").asc())
    return scores.withColumn("position", F.row_number().over(order).cast("int"))


def sort_terms(terms: DataFrame) -> DataFrame:
    """Terms numbered by ZIP then category (1-based ``position``)."""
    order = Window.orderBy("ZIPCode", "crimeID")
    return terms.select(F.row_number().over(order).cast("long").alias("position"),
                        "crimeID", "Weight", "X_n_i", "max_X_n", "min_X_n", "ZIPCode")


#: Scores closer than this share a rank.
SAME_SCORE = "1e-9D"


def rank_robustness(incidents: DataFrame, taxonomy: DataFrame, areas: DataFrame) -> DataFrame:
    """Each scored ZIP's safety rank, and its best and worst one when one category's weight moves by one.

    A weight enters the score linearly, so a ZIP's scores in all scenarios
    follow from its own terms: the cells are counted and joined once, and only
    ZIPs x categories rows are ranked.
    """
    weights = taxonomy.groupBy(F.col("newID").alias("crimeID")).agg(F.count("*").alias("m"), F.sum("Weight").alias("w"))
    place = normalize(F.col("X_n_i"), F.col("min_X_n"), F.col("max_X_n"))
    terms = with_bounds(cell_counts(incidents)).join(weights, "crimeID").withColumn("place", place)
    zips = terms.join(areas.select("ZIPCode"), "ZIPCode", "left_semi").groupBy("ZIPCode").agg(
        F.sum("m").alias("terms"), F.sum(F.col("place") * F.col("w")).alias("severity"),
        F.map_from_entries(F.collect_list(F.struct("crimeID", F.col("place") * F.col("m")))).alias("shares"))
    # One row that lists the scenarios: the base and two for each category.
    scenarios = weights.select("crimeID", F.explode(F.array(F.lit(-1), F.lit(1))).alias("step")).agg(
        F.concat(F.array(F.struct(F.lit(None).cast("int").alias("crimeID"), F.lit(0).alias("step"))),
                 F.collect_list(F.struct("crimeID", "step"))).alias("scenarios"))
    moved = F.coalesce(F.try_element_at("shares", F.coalesce("crimeID", F.lit(-1))), F.lit(0.0)) * F.col("step")
    scores = zips.where("severity is not null").join(F.broadcast(scenarios)).select(
        "ZIPCode", "terms", "severity", "shares", F.inline("scenarios")).select(
        "ZIPCode", "crimeID", "step", (100 * (1 - (F.col("severity") + moved) / 10 / F.col("terms"))).alias("score"))
    ahead = F.expr("count(*) OVER (PARTITION BY crimeID, step ORDER BY score DESC "
                   f"RANGE BETWEEN UNBOUNDED PRECEDING AND {SAME_SCORE} PRECEDING)")
    ranked = scores.withColumn("rank", (ahead + 1).cast("int"))
    return ranked.groupBy("ZIPCode").agg(F.max(F.when(F.col("step") == 0, F.col("rank"))).alias("rank"),
                                         F.min("rank").alias("best"), F.max("rank").alias("worst"))
