"""Complaint cleaning, nearest-centroid placement and offence recoding.

A complaint can be placed when it has a borough and a latitude. Its
candidate centroids are the areas rows whose upper-cased borough equals the
complaint's borough text exactly; the nearest by planar distance wins and
ties go to the earliest areas row in file order. A complaint with no
candidate, or without a longitude, is placed at ZIP 0. Recoding maps the raw
offence code to a category id through the taxonomy; unknown codes drop.

Placement is the costly step, and it never shuffles complaints. The
centroids of each borough are grouped into one sorted array together with
an exact grid index (``centroid_index``): each cell of a grid over the
borough lists only the centroids that can be nearest to some point in it,
about two per cell on real layouts. The planner broadcasts this small
table, and every complaint searches its cell's short list in a single
map-side pass. Strategy ``"per_row"`` searches the full array instead, and
``"distinct_points"`` places each distinct point once and joins back,
which pays off when points repeat heavily.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysafe.functions.geo import loose_borough_key, planar_distance

COMPLAINT_KEY = "BORO_NM"


def filter_locatable(complaints: DataFrame) -> DataFrame:
    """Keep complaints with a borough and a latitude; longitude is not tested."""
    return complaints.where(F.col("BORO_NM").isNotNull() & F.col("Latitude").isNotNull())


def project_complaints(complaints: DataFrame) -> DataFrame:
    """The six complaint columns scoring uses, under their scoring names."""
    return complaints.select(
        F.col("CMPLNT_NUM").alias("ID"),
        F.col("KY_CD").alias("crimeID"),
        F.col("OFNS_DESC").alias("crimeType"),
        F.col("BORO_NM").alias("Borough"),
        "Latitude",
        "Longitude",
    )


def centroid_candidates(areas: DataFrame) -> DataFrame:
    """One row per borough key: its centroids as an array in file order.

    ``areas`` must carry ``ord`` and ``BoroughKey`` (see ``read_areas``).
    """
    entry = F.struct("ord", "ZIPCode", "Latitude", "Longitude", "Neighborhood")
    return (areas.groupBy("BoroughKey")
            .agg(F.sort_array(F.collect_list(entry)).alias("candidates")))


def nearest_candidate(candidates: Column, lat: Column, lon: Column) -> Column:
    """The candidate with the least (distance, ord), as one struct.

    The least struct is taken in a single pass, so the whole result is one
    expression; NULL when the array is NULL or empty, or when the point
    lacks a coordinate.
    """
    ranked = F.transform(candidates, lambda c: F.struct(
        planar_distance(lat, lon, c["Latitude"], c["Longitude"]).alias("distance"),
        c["ord"].alias("ord"),
        c["ZIPCode"].alias("ZIPCode"),
        c["Neighborhood"].alias("Neighborhood"),
    ))
    return F.when(lon.isNotNull() & lat.isNotNull(), F.array_min(ranked))


# Cells per side of each borough's grid in the candidate index.
INDEX_GRID = 32
# Share of a borough's centroid span added on every side of its grid.
INDEX_MARGIN = 0.25
# Slack in degrees that covers rounding when a point's cell is computed.
INDEX_SLACK = 1e-9


def centroid_index(areas: DataFrame, grid: int = INDEX_GRID) -> DataFrame:
    """Per borough key: all centroids plus a grid of short candidate lists.

    Each borough's centroid bounding box (widened by ``INDEX_MARGIN``) is cut
    into ``grid`` x ``grid`` cells. A cell lists, by 1-based position in the
    sorted ``candidates`` array, every centroid whose least distance to the
    cell is at most the smallest greatest distance of any centroid to the
    cell. Every point in the cell has its nearest centroids (ties included)
    in that list, so searching the list is exact; cell edges are widened by
    ``INDEX_SLACK`` to absorb rounding. Points outside the grid use the full
    array. The index is computed with array functions on one row per
    borough, so it costs one small aggregation of the areas table and its
    size is bounded by centroids x cells.
    """
    cands = F.col("candidates")
    lats = F.transform(cands, lambda e: e["Latitude"])
    lons = F.transform(cands, lambda e: e["Longitude"])
    boxed = (centroid_candidates(areas)
             .withColumn("_lat0", F.array_min(lats)).withColumn("_lat1", F.array_max(lats))
             .withColumn("_lon0", F.array_min(lons)).withColumn("_lon1", F.array_max(lons)))
    span_y = F.greatest(F.col("_lat1") - F.col("_lat0"), F.lit(1e-6))
    span_x = F.greatest(F.col("_lon1") - F.col("_lon0"), F.lit(1e-6))
    gridded = (boxed
               .withColumn("y0", F.col("_lat0") - span_y * INDEX_MARGIN)
               .withColumn("x0", F.col("_lon0") - span_x * INDEX_MARGIN)
               .withColumn("hy", span_y * (1 + 2 * INDEX_MARGIN) / grid)
               .withColumn("hx", span_x * (1 + 2 * INDEX_MARGIN) / grid)
               .drop("_lat0", "_lat1", "_lon0", "_lon1"))

    def rect(cell):
        gy = (cell / grid).cast("int")
        gx = cell % grid
        return (F.col("y0") + gy * F.col("hy") - INDEX_SLACK, F.col("y0") + (gy + 1) * F.col("hy") + INDEX_SLACK,
                F.col("x0") + gx * F.col("hx") - INDEX_SLACK, F.col("x0") + (gx + 1) * F.col("hx") + INDEX_SLACK)

    def far(e, cell):
        y0, y1, x0, x1 = rect(cell)
        dy = F.greatest(F.abs(e["Latitude"] - y0), F.abs(e["Latitude"] - y1))
        dx = F.greatest(F.abs(e["Longitude"] - x0), F.abs(e["Longitude"] - x1))
        return F.sqrt(dy * dy + dx * dx)

    def near(e, cell):
        y0, y1, x0, x1 = rect(cell)
        dy = F.greatest(y0 - e["Latitude"], F.lit(0.0), e["Latitude"] - y1)
        dx = F.greatest(x0 - e["Longitude"], F.lit(0.0), e["Longitude"] - x1)
        return F.sqrt(dy * dy + dx * dx)

    all_cells = F.sequence(F.lit(0), F.lit(grid * grid - 1))
    bounded = gridded.withColumn("_bound", F.transform(
        all_cells, lambda cell: F.array_min(F.transform(cands, lambda e: far(e, cell)))))
    positions = F.sequence(F.lit(1), F.size(cands))
    return bounded.withColumn("cells", F.transform(F.col("_bound"), lambda b, cell: F.filter(
        positions, lambda p: near(F.element_at(cands, p), cell) <= b + INDEX_SLACK))).drop("_bound")


def _pick_nearest(df: DataFrame, positions: Column) -> DataFrame:
    """Add ``_best``: the nearest of the listed candidate positions.

    ``positions`` are 1-based indexes into the row's ``candidates`` array,
    ascending, so the first least distance is the earliest areas row. Each
    step is its own column so the distance array is built once per row.
    """
    cands = F.col("candidates")
    lat, lon = F.col("Latitude"), F.col("Longitude")
    with_list = df.withColumn("_list", F.when(lat.isNotNull() & lon.isNotNull(), positions))
    with_d = with_list.withColumn("_d", F.transform(F.col("_list"), lambda p: planar_distance(
        lat, lon, F.element_at(cands, p)["Latitude"], F.element_at(cands, p)["Longitude"])))
    with_i = with_d.withColumn("_i", F.array_position(F.col("_d"), F.array_min(F.col("_d"))).cast("int"))
    with_c = with_i.withColumn("_c", F.when(F.col("_i") > 0, F.element_at(
        cands, F.element_at(F.col("_list"), F.col("_i")))))
    best = F.when(F.col("_c").isNotNull(), F.struct(
        F.element_at(F.col("_d"), F.col("_i")).alias("distance"), F.col("_c")["ord"].alias("ord"),
        F.col("_c")["ZIPCode"].alias("ZIPCode"), F.col("_c")["Neighborhood"].alias("Neighborhood")))
    return with_c.withColumn("_best", best).drop("_list", "_d", "_i", "_c")


def _all_positions() -> Column:
    return F.sequence(F.lit(1), F.size(F.col("candidates")))


def grid_positions(grid: int = INDEX_GRID) -> Column:
    """Candidate positions to search for a point joined to its ``centroid_index`` row."""
    gy = F.floor((F.col("Latitude") - F.col("y0")) / F.col("hy"))
    gx = F.floor((F.col("Longitude") - F.col("x0")) / F.col("hx"))
    inside = (gy >= 0) & (gy < grid) & (gx >= 0) & (gx < grid)
    return F.when(inside, F.element_at(F.col("cells"), (gy * grid + gx + 1).cast("int"))) \
        .otherwise(_all_positions())


def _place_indexed(located: DataFrame, areas: DataFrame) -> DataFrame:
    index = centroid_index(areas)
    joined = located.join(index, located[COMPLAINT_KEY] == index["BoroughKey"], "left")
    return (_pick_nearest(joined, F.when(F.col("candidates").isNotNull(), grid_positions()))
            .drop("BoroughKey", "candidates", "cells", "y0", "x0", "hy", "hx"))


def _place_per_row(located: DataFrame, candidates: DataFrame) -> DataFrame:
    joined = located.join(candidates, located[COMPLAINT_KEY] == candidates["BoroughKey"], "left")
    return (_pick_nearest(joined, F.when(F.col("candidates").isNotNull(), _all_positions()))
            .drop("candidates", "BoroughKey"))


def _place_distinct_points(located: DataFrame, candidates: DataFrame) -> DataFrame:
    keys = [COMPLAINT_KEY, "Latitude", "Longitude"]
    points = located.where(F.col("Longitude").isNotNull()).select(*keys).distinct()
    placed = (points.join(candidates, points[COMPLAINT_KEY] == candidates["BoroughKey"], "inner")
              .select(*keys, nearest_candidate(F.col("candidates"), F.col("Latitude"),
                                               F.col("Longitude")).alias("_best")))
    cond = [located[k] == placed[k] for k in keys]
    return (located.join(placed, cond, "left")
            .select(located["*"], placed["_best"]))


def place_complaints(located: DataFrame, areas: DataFrame, strategy: str = "indexed") -> DataFrame:
    """Add ``ZIPCode``, ``Neighborhood`` and ``distance`` of the nearest centroid.

    ``strategy`` is ``"indexed"`` (grid-indexed short lists, no shuffle of
    complaints), ``"per_row"`` (full candidate array, no shuffle) or
    ``"distinct_points"`` (place each distinct point once, join back).
    The candidate join carries no broadcast hint: the planner broadcasts the
    per-borough table while its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution
    re-checks the real size); beyond it the join shuffles on the borough
    key and adaptive skew handling splits a borough that holds most rows.
    The index is bounded by centroids x grid cells, independent of the
    number of complaints.
    """
    candidates = centroid_candidates(areas)
    if strategy == "indexed":
        placed = _place_indexed(located, areas)
    elif strategy == "per_row":
        placed = _place_per_row(located, candidates)
    elif strategy == "distinct_points":
        placed = _place_distinct_points(located, candidates)
    else:
        raise ValueError(f"unknown placement strategy: {strategy}")
    return (placed
            .withColumn("ZIPCode", F.coalesce(F.col("_best.ZIPCode"), F.lit(0)).cast("int"))
            .withColumn("Neighborhood", F.col("_best.Neighborhood"))
            .withColumn("distance", F.col("_best.distance"))
            .drop("_best"))


def nearest_area(complaints: DataFrame, areas: DataFrame, strategy: str = "indexed") -> DataFrame:
    """Each placeable complaint with its nearest centroid's ZIP and neighborhood."""
    placed = place_complaints(filter_locatable(complaints), areas, strategy)
    return placed.select("CMPLNT_NUM", "BORO_NM", "Latitude", "Longitude",
                         "ZIPCode", "Neighborhood")


def locate_complaints(complaints: DataFrame, areas: DataFrame, strategy: str = "indexed") -> DataFrame:
    """The located complaint row: id, raw code, description, point, ZIP, names."""
    placed = place_complaints(filter_locatable(complaints), areas, strategy)
    return placed.select(
        F.col("CMPLNT_NUM").alias("ID"),
        F.col("KY_CD").alias("crimeID"),
        F.col("OFNS_DESC").alias("crimeType"),
        "Latitude", "Longitude", "ZIPCode", "Neighborhood",
        F.col("BORO_NM").alias("Borough"),
    )


def recode_offences(located: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Recode located rows from raw code to category id; unknown codes drop.

    ``located`` has the ``locate_complaints`` layout. The taxonomy's raw
    code is unique, so no row multiplies.
    """
    codes = taxonomy.select(
        F.col("crimeID").alias("_code"), F.col("newID"), F.col("newType"), F.col("Weight"))
    return (located.join(codes, located["crimeID"] == codes["_code"], "inner")
            .select("ID", F.col("crimeID").alias("rawCode"), F.col("newID").alias("crimeID"),
                    "newType", "Weight", "Latitude", "Longitude", "ZIPCode"))


def project_incidents(recoded: DataFrame) -> DataFrame:
    """The prepared incident layout: category id, point and ZIP."""
    return recoded.select("crimeID", "Latitude", "Longitude", "ZIPCode")


def prepare_incidents(complaints: DataFrame, areas: DataFrame, taxonomy: DataFrame,
                      strategy: str = "indexed", keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw complaints to recoded incidents placed at their nearest centroid.

    Recoding is an inner join with the small taxonomy; it runs before
    placement so complaints with unknown codes never reach the distance
    work. The result is the same as placing first. ``keep`` names complaint
    columns to carry along (for example the report time).
    """
    located = filter_locatable(complaints)
    codes = taxonomy.select(F.col("crimeID").alias("_code"), "newID")
    recoded = located.join(codes, located["KY_CD"] == codes["_code"], "inner")
    placed = place_complaints(recoded, areas, strategy)
    return placed.select(F.col("newID").alias("crimeID"), "Latitude", "Longitude", "ZIPCode", *keep)


def drop_reason(complaints: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``reason``: why preparation drops the row, NULL when it is kept.

    The first that applies: no borough, no latitude, unknown offence code.
    """
    codes = taxonomy.select(F.col("crimeID").alias("_known")).distinct()
    tagged = complaints.join(codes, complaints["KY_CD"] == codes["_known"], "left")
    reason = (F.when(F.col("BORO_NM").isNull(), F.lit("no_borough"))
              .when(F.col("Latitude").isNull(), F.lit("no_latitude"))
              .when(F.col("_known").isNull(), F.lit("unknown_code")))
    return tagged.withColumn("reason", reason).drop("_known")


def quarantine_complaints(complaints: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Complaint rows preparation drops, each with the first reason."""
    return (drop_reason(complaints, taxonomy)
            .where(F.col("reason").isNotNull())
            .select("CMPLNT_NUM", "KY_CD", "BORO_NM", "Latitude", "Longitude", "reason"))


def recover_zip_zero(complaints: DataFrame, areas: DataFrame) -> DataFrame:
    """Complaints that fall to ZIP 0 only by the spelling of their borough, with the ZIP they should get.

    Spellings may differ in case, Unicode form and spaces at the end. Each
    distinct one is compared once; the complaints themselves are only placed.
    """
    known = complaints.dropna(subset=["BORO_NM", "Latitude", "Longitude"]).select("CMPLNT_NUM", "BORO_NM", "Latitude", "Longitude")
    exact = areas.select(F.col("BoroughKey").alias("BORO_NM")).distinct()
    spellings = known.select("BORO_NM").distinct().join(exact, "BORO_NM", "left_anti").select(
        F.col("BORO_NM").alias("typed"), loose_borough_key("BORO_NM").alias("BORO_NM"))
    loose = areas.withColumn("BoroughKey", loose_borough_key("Borough"))
    meant = spellings.join(loose.select(F.col("BoroughKey").alias("BORO_NM")), "BORO_NM", "left_semi")
    lost = known.withColumnRenamed("BORO_NM", "typed").join(meant, "typed")
    placed = place_complaints(lost, loose).join(areas.select("ZIPCode", "Borough"), "ZIPCode")
    return placed.select("CMPLNT_NUM", F.col("typed").alias("BORO_NM"), "Latitude", "Longitude", "Borough", "ZIPCode")
