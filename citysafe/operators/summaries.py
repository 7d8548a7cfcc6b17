"""Count summaries by category label and by neighborhood.

The published summaries join every incident to every taxonomy row of its
category, so a category with m taxonomy rows is counted m times; the
``*_distinct`` variants count each incident once. All of them aggregate the
incidents per (category, ZIP) first, on the map side, and only then join
the small dimension tables, so the joins never see raw incident rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citysafe.operators.scoring import cell_counts, distinct_taxonomy


def _categories(taxonomy: DataFrame, fanout: bool) -> DataFrame:
    return taxonomy.select("newID", "newType", "Weight") if fanout else distinct_taxonomy(taxonomy)


def label_incidents(incidents: DataFrame, taxonomy: DataFrame, fanout: bool = True) -> DataFrame:
    """Each incident paired with every taxonomy row of its category id.

    With ``fanout=False`` each incident pairs once per distinct
    (category, label, weight).
    """
    tax = _categories(taxonomy, fanout)
    return (incidents.join(tax, incidents["crimeID"] == tax["newID"], "inner")
            .select("crimeID", "newType", "Weight", "ZIPCode"))


def star_join(incidents: DataFrame, taxonomy: DataFrame, areas: DataFrame,
              fanout: bool = True) -> DataFrame:
    """Incident x taxonomy rows of its category x the areas row of its ZIP."""
    tax = _categories(taxonomy, fanout).select("newID", "newType")
    dims = areas.select("ZIPCode", "Neighborhood", "Borough")
    return (incidents.join(tax, incidents["crimeID"] == tax["newID"], "inner")
            .join(dims, "ZIPCode", "inner")
            .select("crimeID", "newType", "ZIPCode", "Neighborhood", "Borough"))


def _category_rows(taxonomy: DataFrame, fanout: bool) -> DataFrame:
    """Per category id: its label and how many times an incident counts."""
    if fanout:
        return taxonomy.groupBy("newID", "newType").agg(F.count(F.lit(1)).alias("_m"))
    return distinct_taxonomy(taxonomy).select("newID", "newType").withColumn("_m", F.lit(1).cast("long"))


def counts_by_category(incidents: DataFrame, taxonomy: DataFrame, fanout: bool = True,
                       cells: DataFrame | None = None) -> DataFrame:
    """Crimes_Count per category label.

    With ``fanout=True`` each incident counts once per taxonomy row of its
    category (the published figures); with ``False`` once.
    """
    cells = cells if cells is not None else cell_counts(incidents)
    per_cat = cells.groupBy("crimeID").agg(F.sum("X_n_i").alias("_n"))
    cats = _category_rows(taxonomy, fanout)
    return (per_cat.join(cats, per_cat["crimeID"] == cats["newID"], "inner")
            .groupBy(F.col("newType").alias("Crime_Type"))
            .agg(F.sum(F.col("_n") * F.col("_m")).cast("long").alias("Crimes_Count")))


def counts_by_neighborhood(incidents: DataFrame, taxonomy: DataFrame, areas: DataFrame,
                           fanout: bool = True, cells: DataFrame | None = None) -> DataFrame:
    """Crimes_Count per neighborhood name (borough not in the key)."""
    cells = cells if cells is not None else cell_counts(incidents)
    if fanout:
        factors = taxonomy.groupBy("newID").agg(F.count(F.lit(1)).alias("_m"))
    else:
        factors = taxonomy.select("newID").distinct().withColumn("_m", F.lit(1).cast("long"))
    dims = areas.select("ZIPCode", "Neighborhood")
    return (cells.join(factors, cells["crimeID"] == factors["newID"], "inner")
            .join(dims, "ZIPCode", "inner")
            .groupBy("Neighborhood")
            .agg(F.sum(F.col("X_n_i") * F.col("_m")).cast("long").alias("Crimes_Count")))


def neighborhood_category_counts(incidents: DataFrame, taxonomy: DataFrame,
                                 areas: DataFrame) -> DataFrame:
    """Incidents per (neighborhood, category label), each counted once."""
    cells = cell_counts(incidents)
    cats = taxonomy.select("newID", "newType").distinct()
    dims = areas.select("ZIPCode", "Neighborhood")
    return (cells.join(cats, cells["crimeID"] == cats["newID"], "inner")
            .join(dims, "ZIPCode", "inner")
            .groupBy("Neighborhood", F.col("newType").alias("Crime_Type"))
            .agg(F.sum("X_n_i").cast("long").alias("Crimes_Count")))


def top_categories_per_zip(incidents: DataFrame, taxonomy: DataFrame, areas: DataFrame,
                           k: int = 3) -> DataFrame:
    """The k most frequent categories of each known ZIP, ties by category id."""
    cells = cell_counts(incidents)
    cats = taxonomy.select("newID", "newType").distinct()
    zips = areas.select("ZIPCode").distinct()
    known = (cells.join(zips, "ZIPCode", "left_semi")
             .join(cats, cells["crimeID"] == cats["newID"], "inner"))
    order = Window.partitionBy("ZIPCode").orderBy(F.col("X_n_i").desc(), F.col("crimeID").asc())
    return (known.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("ZIPCode", "rank", "crimeID", F.col("newType").alias("Crime_Type"),
                    F.col("X_n_i").cast("long").alias("Crimes_Count")))


def rank_counts(counts: DataFrame, label: str) -> DataFrame:
    """Add ``position``: ascending count, ties by label (the bar-chart order).

    Count summaries have one row per label, a bounded set.
    """
    order = Window.orderBy(F.col("Crimes_Count").asc(), F.col(label).asc())
    return counts.withColumn("position", F.row_number().over(order).cast("int"))
