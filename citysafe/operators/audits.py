"""Data-quality audits of the inputs the score depends on.

Each audit aggregates first (map-side partial aggregation absorbs hot
keys) and joins only small dimension tables, so none of them moves raw
rows more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citysafe.operators.locate import (COMPLAINT_KEY, centroid_index, filter_locatable,
                                       grid_positions, place_complaints)
from citysafe.functions.geo import planar_distance
from citysafe.operators.scoring import cell_counts

COMPLAINT_COLUMNS = ["CMPLNT_NUM", "CMPLNT_FR_DT", "RPT_DT", "KY_CD", "OFNS_DESC",
                     "LAW_CAT_CD", "BORO_NM", "ADDR_PCT_CD", "Latitude", "Longitude"]


def duplicate_complaints(complaints: DataFrame) -> DataFrame:
    """Rows that occur more than once, identical in all ten columns."""
    return (complaints.groupBy(*COMPLAINT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def conflicting_complaint_ids(complaints: DataFrame) -> DataFrame:
    """Complaint numbers whose rows differ: versions, codes, first and last report.

    One slim pass finds the numbers whose row hashes differ; only their rows
    are then compared in full.
    """
    # A hash skips NULLs, so their places are hashed too.
    row = F.xxhash64(*COMPLAINT_COLUMNS, *[F.isnull(c) for c in COMPLAINT_COLUMNS])
    differing = (complaints.groupBy(F.col("CMPLNT_NUM").alias("_id"))
                 .agg(F.min(row).alias("_low"), F.max(row).alias("_high"))
                 .where("_low <> _high").select("_id"))
    versions = (complaints.select(*COMPLAINT_COLUMNS)
                .join(differing, F.col("CMPLNT_NUM").eqNullSafe(F.col("_id")), "left_semi").distinct())
    return (versions.groupBy("CMPLNT_NUM")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.sort_array(F.collect_set("KY_CD")).alias("codes"),
                 F.min("RPT_DT").alias("firstReport"),
                 F.max("RPT_DT").alias("lastReport"))
            .where(F.col("versions") >= 2))


def top_repeated_points(complaints: DataFrame, n: int = 20) -> DataFrame:
    """The n coordinates shared by most complaints, with their share of rows.

    The top-n is taken per partition and merged (no global sort of all
    points); the total is a scalar subquery.
    """
    pts = complaints.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    total = pts.agg(F.count(F.lit(1))).scalar()
    top = (pts.groupBy("Latitude", "Longitude").agg(F.count(F.lit(1)).alias("complaints"))
           .orderBy(F.col("complaints").desc(), "Latitude", "Longitude")
           .limit(n))
    order = Window.orderBy(F.col("complaints").desc(), "Latitude", "Longitude")
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "Latitude", "Longitude", "complaints",
                      (F.col("complaints") / total).alias("share"))


def unknown_offence_codes(complaints: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Raw codes the taxonomy cannot recode (NULL included), with row counts."""
    per_code = complaints.groupBy("KY_CD").agg(F.count(F.lit(1)).alias("complaints"))
    known = taxonomy.select(F.col("crimeID").alias("KY_CD")).distinct()
    cat_ids = taxonomy.select(F.col("newID").alias("_cat")).distinct()
    unknown = per_code.join(known, "KY_CD", "left_anti")
    return (unknown.join(cat_ids, unknown["KY_CD"] == cat_ids["_cat"], "left")
            .select("KY_CD", "complaints", F.col("_cat").isNotNull().alias("isCategoryId")))


def history_anomalies(history: DataFrame, taxonomy: DataFrame, areas: DataFrame) -> DataFrame:
    """Counts of suspicious incident rows per kind of problem.

    One aggregation over identical rows gives both the repeat count and a
    weight for every other flag, so the history is scanned once.
    """
    groups = history.groupBy("crimeID", "Latitude", "Longitude", "ZIPCode").agg(
        F.count(F.lit(1)).alias("_n"))
    zips = areas.select(F.col("ZIPCode").alias("_zip")).distinct()
    cats = taxonomy.select(F.col("newID").alias("_cat")).distinct()
    codes = taxonomy.select(F.col("crimeID").alias("_code")).distinct()
    flagged = (groups.join(zips, groups["ZIPCode"] == zips["_zip"], "left")
               .join(cats, groups["crimeID"] == cats["_cat"], "left")
               .join(codes, groups["crimeID"] == codes["_code"], "left"))
    unknown_cat = F.col("_cat").isNull()
    flags = {
        "zip_zero": F.col("ZIPCode") == 0,
        "zip_unknown": (F.col("ZIPCode") != 0) & F.col("_zip").isNull(),
        "category_unknown": unknown_cat,
        "raw_code": unknown_cat & F.col("_code").isNotNull(),
        "point_null": F.col("Latitude").isNull() | F.col("Longitude").isNull(),
    }
    sums = [F.sum(F.when(cond, F.col("_n")).otherwise(0)).alias(name) for name, cond in flags.items()]
    sums.append(F.sum(F.col("_n") - 1).alias("repeat"))
    totals = flagged.agg(*sums)
    names = list(flags) + ["repeat"]
    return (totals.unpivot([], names, "problem", "rows")
            .where(F.col("rows") > 0)
            .select("problem", F.col("rows").cast("long")))


def borough_spelling_audit(complaints: DataFrame, areas: DataFrame) -> DataFrame:
    """Every borough text in complaints, its rows, and whether it has centroids."""
    per_text = complaints.groupBy("BORO_NM").agg(F.count(F.lit(1)).alias("rows"))
    keys = areas.select(F.col("BoroughKey")).distinct()
    return (per_text.join(keys, per_text["BORO_NM"] == keys["BoroughKey"], "left")
            .select("BORO_NM", "rows", F.col("BoroughKey").isNotNull().alias("matches")))


def zip_zero_complaints(complaints: DataFrame, areas: DataFrame) -> DataFrame:
    """Placeable complaints that fall to ZIP 0, per borough text.

    A row falls to ZIP 0 exactly when its borough has no centroid or it has
    no longitude, so no distance needs computing.
    """
    located = filter_locatable(complaints)
    keys = areas.select(F.col("BoroughKey")).distinct()
    tagged = located.join(keys, located["BORO_NM"] == keys["BoroughKey"], "left")
    return (tagged.where(F.col("BoroughKey").isNull() | F.col("Longitude").isNull())
            .groupBy("BORO_NM").agg(F.count(F.lit(1)).alias("complaints")))


def distance_to_centroid(complaints: DataFrame, areas: DataFrame, strategy: str = "indexed") -> DataFrame:
    """Planar distance from each placed complaint to its assigned centroid.

    Complaints that would fall to ZIP 0 are left out before placement: a
    filter on the placed ZIP would compute every distance twice.
    """
    keys = areas.select(F.col("BoroughKey").alias("_key")).distinct()
    placeable = (filter_locatable(complaints).where(F.col("Longitude").isNotNull())
                 .join(keys, F.col(COMPLAINT_KEY) == F.col("_key"), "left_semi"))
    return place_complaints(placeable, areas, strategy).select("CMPLNT_NUM", "ZIPCode", "distance")


def distance_tie_points(complaints: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct points whose nearest centroids tie exactly, with the tied ZIPs.

    Each distinct point searches the short list of its grid cell in the
    centroid index, which holds every centroid that can be nearest there,
    ties included. Cells with one candidate cannot tie and are skipped.
    """
    keys = [COMPLAINT_KEY, "Latitude", "Longitude"]
    points = (complaints.where(F.col("BORO_NM").isNotNull() & F.col("Latitude").isNotNull()
                               & F.col("Longitude").isNotNull())
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")))
    index = centroid_index(areas)
    joined = points.join(index, points[COMPLAINT_KEY] == index["BoroughKey"], "inner").where(F.size(grid_positions()) > 1)
    lat, lon, cands = F.col("Latitude"), F.col("Longitude"), F.col("candidates")
    # Candidates sorted by (distance, file order): the tied ones form a
    # prefix, whose length is the number of distances equal to the first.
    ranked = F.sort_array(F.transform(grid_positions(), lambda p: F.struct(
        planar_distance(lat, lon, F.element_at(cands, p)["Latitude"],
                        F.element_at(cands, p)["Longitude"]).alias("d"),
        F.element_at(cands, p)["ord"].alias("o"), F.element_at(cands, p)["ZIPCode"].alias("z"))))
    with_r = joined.select(*keys, "rows", ranked.alias("_r"))
    ds = F.transform(F.col("_r"), lambda e: e["d"])
    ties = F.size(ds) - F.size(F.array_remove(ds, F.element_at(ds, 1)))
    tied = F.transform(F.slice(F.col("_r"), F.lit(1), ties), lambda e: e["z"])
    return (with_r.where(ties >= 2)
            .select(*keys, tied.alias("tiedZIPs"), "rows")
            .select(*keys, "tiedZIPs", F.element_at("tiedZIPs", 1).alias("winner"), "rows"))


def approx_distinct_points(complaints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct points per borough text (HyperLogLog++), capped by rows."""
    pts = complaints.where(F.col("BORO_NM").isNotNull() & F.col("Latitude").isNotNull()
                           & F.col("Longitude").isNotNull())
    agg = pts.groupBy("BORO_NM").agg(
        F.approx_count_distinct(F.struct("Latitude", "Longitude"), rsd).alias("_p"),
        F.count(F.lit(1)).alias("rows"))
    return agg.select("BORO_NM", F.least(F.col("_p"), F.col("rows")).alias("points"), "rows")


def area_coverage(areas: DataFrame, shapes: DataFrame, history: DataFrame,
                  taxonomy: DataFrame) -> DataFrame:
    """Per centroid: ring count, incident count and whether the ZIP is scored."""
    rings = shapes.groupBy(F.col("postalcode").alias("ZIPCode")).agg(F.count(F.lit(1)).alias("rings"))
    cells = cell_counts(history)
    cats = taxonomy.select(F.col("newID").alias("_cat")).distinct()
    per_zip = (cells.join(cats, cells["crimeID"] == cats["_cat"], "left")
               .groupBy("ZIPCode")
               .agg(F.sum("X_n_i").alias("incidents"),
                    F.max(F.col("_cat").isNotNull()).alias("scored")))
    base = areas.select("ZIPCode")
    return (base.join(rings, "ZIPCode", "left").join(per_zip, "ZIPCode", "left")
            .select("ZIPCode",
                    F.coalesce("rings", F.lit(0)).cast("long").alias("rings"),
                    F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
                    F.coalesce("scored", F.lit(False)).alias("scored")))


def taxonomy_fanout_audit(taxonomy: DataFrame) -> DataFrame:
    """Per category id: taxonomy rows, label and weight agreement, codes, clashes."""
    per_cat = taxonomy.groupBy("newID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("newType").alias("labels"),
        F.countDistinct("Weight").alias("weights"),
        F.sort_array(F.collect_list("crimeID")).alias("codes"))
    other = taxonomy.select(F.col("crimeID").alias("_code"), F.col("newID").alias("_owner"))
    clash = (per_cat.select("newID")
             .join(other, (F.col("newID") == F.col("_code")) & (F.col("_owner") != F.col("newID")),
                   "left_semi")
             .withColumn("codeClash", F.lit(True)))
    return (per_cat.join(clash, "newID", "left")
            .select("newID", "rows", "labels", "weights", "codes",
                    F.coalesce("codeClash", F.lit(False)).alias("codeClash")))


def borough_keys(areas: DataFrame) -> DataFrame:
    """Each centroid's borough and the upper-cased key complaints match on."""
    return areas.select("ZIPCode", "Borough", "BoroughKey")


def report_lag_profile(complaints: DataFrame, taxonomy: DataFrame, late_days: int = 30,
                       accuracy: int = 10_000) -> DataFrame:
    """How long complaints take to be reported, per borough text and category label.

    Lag is RPT_DT minus CMPLNT_FR_DT in days (rows without an offence start
    are left out). Per group: complaints, rows reported more than
    ``late_days`` days after the offence and their share, and the median and
    90th-percentile lag from a mergeable quantile sketch, so no group is ever
    held in memory. Unknown codes form the label NULL.
    """
    labels = taxonomy.select(F.col("crimeID").alias("_code"), "newType")
    lag = (F.unix_seconds(F.col("RPT_DT")) - F.unix_seconds(F.col("CMPLNT_FR_DT"))) / F.lit(86400.0)
    rows = (complaints.where(F.col("CMPLNT_FR_DT").isNotNull())
            .join(labels, complaints["KY_CD"] == labels["_code"], "left")
            .select("BORO_NM", F.col("newType").alias("Crime_Type"), lag.alias("_lag")))
    late = F.sum((F.col("_lag") > late_days).cast("long"))
    quantiles = F.percentile_approx("_lag", [0.5, 0.9], accuracy)
    return (rows.groupBy("BORO_NM", "Crime_Type")
            .agg(F.count(F.lit(1)).alias("complaints"), late.alias("late"), quantiles.alias("_q"))
            .select("BORO_NM", "Crime_Type", "complaints", "late",
                    (F.col("late") / F.col("complaints")).alias("lateShare"),
                    F.col("_q")[0].alias("medianDays"), F.col("_q")[1].alias("p90Days")))
