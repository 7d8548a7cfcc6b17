"""Grid-based spatial operators: approximate placement, centroid refits,
hot-spot clusters and a learned point-to-ZIP classifier.

All of them reduce complaints to a bounded set first (distinct points or
grid cells, whose number depends on the area covered, not on the number of
rows) and do the geometric work there.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysafe.operators.components import connected_components
from citysafe.operators.locate import (COMPLAINT_KEY, centroid_candidates, filter_locatable,
                                       nearest_candidate)
from citysafe.session import checkpoint_root


def grid_cell(lat, lon, size: float):
    """Integer grid cell of a point for cells ``size`` degrees wide."""
    return (F.floor(lat / F.lit(size)).cast("long"), F.floor(lon / F.lit(size)).cast("long"))


def approx_nearest_area(complaints: DataFrame, areas: DataFrame, max_error: float = 0.002) -> DataFrame:
    """Place complaints at a centroid at most ``max_error`` degrees farther than the nearest.

    Points are snapped to the centre of a grid cell whose half-diagonal is
    ``max_error / 2``; snapping moves a point by at most that much, so the
    centroid nearest to the snapped point is within ``max_error`` of the
    true least distance. Each distinct (borough, cell) is placed once.
    """
    size = max_error / math.sqrt(2)
    located = filter_locatable(complaints)
    gy, gx = grid_cell(F.col("Latitude"), F.col("Longitude"), size)
    keyed = located.withColumn("_gy", gy).withColumn("_gx", gx)
    cells = (keyed.where(F.col("Longitude").isNotNull())
             .select(COMPLAINT_KEY, "_gy", "_gx").distinct())
    cy = (F.col("_gy").cast("double") + F.lit(0.5)) * F.lit(size)
    cx = (F.col("_gx").cast("double") + F.lit(0.5)) * F.lit(size)
    cands = centroid_candidates(areas)
    placed = (cells.join(cands, cells[COMPLAINT_KEY] == cands["BoroughKey"], "inner")
              .select(COMPLAINT_KEY, "_gy", "_gx",
                      nearest_candidate(F.col("candidates"), cy, cx)["ZIPCode"].alias("_zip")))
    out = keyed.join(placed, [COMPLAINT_KEY, "_gy", "_gx"], "left")
    return out.select("CMPLNT_NUM", "Latitude", "Longitude",
                      F.when(F.col("Longitude").isNull(), F.lit(0))
                      .otherwise(F.coalesce("_zip", F.lit(0))).cast("int").alias("ZIPCode"))


def refit_points(complaints: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct complaint points with a borough that has centroids, with weights."""
    keys = areas.select(F.col("BoroughKey")).distinct()
    pts = complaints.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    return (pts.join(keys, pts[COMPLAINT_KEY] == keys["BoroughKey"], "left_semi")
            .groupBy(COMPLAINT_KEY, "Latitude", "Longitude").agg(F.count(F.lit(1)).alias("w")))


#: Height in degrees of the strips in which points are sorted, so that a block of them covers a small area.
STRIP = 1 / 32
#: Slack in degrees for distances that are compared before points are measured one by one.
ROUNDING = 1e-9


def _packed_points(points: DataFrame) -> DataFrame:
    """Weighted points in blocks of neighbours of one borough, as bytes, so that every round reads them as arrays."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pc.run_end_encode(batch.column(0)) if batch.num_rows else None
            first = 0
            for key, last in zip(runs.values, runs.run_ends) if runs else ():
                block = batch.slice(first, last.as_py() - first)
                first = last.as_py()
                yield pa.record_batch([pa.array([key.as_py()]), *[
                    pa.array([column.to_numpy(zero_copy_only=False).astype(float).tobytes()], pa.binary())
                    for column in block.columns[1:]]], ["key", "lat", "lon", "w"])

    return (points.select(COMPLAINT_KEY, "Latitude", "Longitude", "w")
            .sortWithinPartitions(COMPLAINT_KEY, F.floor(F.col("Latitude") / STRIP), "Longitude")
            .mapInArrow(task, "key string, lat binary, lon binary, w binary"))


def _nearest_centre(lat: np.ndarray, lon: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per point, the position of its nearest centre; the first one if several are, or if no distance is a number.

    A centre is skipped if the whole block of points lies nearer to another one.
    """
    low, high = np.array([lat.min(), lon.min()]), np.array([lat.max(), lon.max()])
    closest = np.hypot(*np.maximum(np.maximum(low - centres, centres - high), 0).T)
    farthest = np.hypot(*np.maximum(np.abs(centres - low), np.abs(centres - high)).T)
    nearest, least = np.zeros(len(lat), np.int32), np.full(len(lat), np.inf)
    for i in np.flatnonzero(~(closest > farthest.min() + ROUNDING)):
        d_lat, d_lon = lat - centres[i, 0], lon - centres[i, 1]
        distance = np.sqrt(d_lat * d_lat + d_lon * d_lon)
        closer = distance < least
        np.copyto(nearest, i, where=closer)
        np.copyto(least, distance, where=closer)
    return nearest


def _assigned(points: DataFrame, centres: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Per task and centre: weight and weighted sums of the points nearest to it, and a digest of the whole assignment."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {key: np.zeros((3, len(ords))) for key, (ords, _) in centres.items()}
        digest = hashlib.blake2b(str(TaskContext.get().partitionId()).encode(), digest_size=8)
        for batch in batches:
            for key, *block in zip(*[column.to_pylist() for column in batch.columns]):
                lat, lon, w = map(np.frombuffer, block)
                nearest = _nearest_centre(lat, lon, centres[key][1])
                digest.update(nearest)
                sums[key] += [np.bincount(nearest, values, sums[key].shape[1]) for values in (w, lat * w, lon * w)]
        mark = int.from_bytes(digest.digest(), "little", signed=True)
        for key, (w, lat, lon) in sums.items():
            used = np.flatnonzero(w)
            yield pa.record_batch([pa.array(centres[key][0][used], pa.int32()), pa.array(w[used]), pa.array(lat[used]),
                                   pa.array(lon[used]), pa.array(np.full(len(used), mark))], ["ord", "w", "lat", "lon", "mark"])

    return points.mapInArrow(task, "ord int, w double, lat double, lon double, mark long")


def centroid_refit(complaints: DataFrame, areas: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Move each ZIP centre to the mean of the complaints nearest to it, repeatedly.

    Lloyd iterations within each borough, started from the area centroids:
    assign every point to its nearest current centre (ties to the earliest
    areas row), move each centre to its points' mean (repeats counted) or
    keep it without points; stop when no assignment changes or after
    ``max_rounds``.

    Points are reduced once to distinct weighted points, packed into arrays
    and checkpointed. A round is one distributed job without a shuffle of
    points: each task measures its arrays against the current centres and
    returns one row of sums per centre, with a digest of its assignment. The
    blocks keep their order, so equal digests mean that no assignment changed.
    As in k-means, only the centres (one row per ZIP) come back to the
    driver, which starts the next round from them.
    """
    spark = complaints.sparkSession
    checkpoint_root(spark)
    points = _packed_points(refit_points(complaints, areas)).checkpoint(eager=True)
    start = areas.select("ord", "ZIPCode", "BoroughKey", "Latitude", "Longitude").orderBy("ord").collect()
    place = {r["ord"]: (r["Latitude"], r["Longitude"]) for r in start}
    by_key: dict[str, list[int]] = {}
    for r in start:
        by_key.setdefault(r["BoroughKey"], []).append(r["ord"])
    last_marks = None
    weights: dict[int, int] = {}
    for _ in range(max_rounds):
        centres = {key: (np.array(ords), np.array([place[o] for o in ords])) for key, ords in by_key.items()}
        stats = _assigned(points, centres).groupBy("ord").agg(
            F.sum("w").alias("w"), (F.sum("lat") / F.sum("w")).alias("lat"), (F.sum("lon") / F.sum("w")).alias("lon"),
            F.bit_xor("mark").alias("mark")).collect()
        weights = {r["ord"]: int(r["w"]) for r in stats}
        marks = {r["ord"]: r["mark"] for r in stats}
        place |= {r["ord"]: (r["lat"], r["lon"]) for r in stats}
        if marks == last_marks:
            break
        last_marks = marks
    final = [(r["ZIPCode"], *place[r["ord"]], weights.get(r["ord"], 0)) for r in start]
    return spark.createDataFrame(final, "ZIPCode int, Latitude double, Longitude double, points long")


def hotspot_clusters(complaints: DataFrame, cell_size: float = 0.005,
                     density_factor: float = 3.0) -> DataFrame:
    """Dense clusters of complaint points, found on a grid.

    Complaints are counted per grid cell; a cell is dense when it holds at
    least ``density_factor`` times the mean count of occupied cells. Dense
    cells touching each other (any of the eight neighbours) form one
    cluster, however long. One row per cluster: id (its least cell), cells,
    complaints, share of all located complaints, weighted centre and
    bounding box.
    """
    checkpoint_root(complaints.sparkSession)
    pts = complaints.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    gy, gx = grid_cell(F.col("Latitude"), F.col("Longitude"), cell_size)
    cells = (pts.groupBy(gy.alias("gy"), gx.alias("gx"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("Latitude").alias("slat"),
                  F.sum("Longitude").alias("slon")))
    mean = cells.agg(F.avg("n")).scalar()
    total = cells.agg(F.sum("n")).scalar()

    def cell_id(y: Column, x: Column) -> Column:
        """One number per cell, in the order of (y, x)."""
        return y * F.lit(1 << 32) + x + F.lit(1 << 31)

    dense = (cells.where(F.col("n") >= mean * F.lit(density_factor))
             .withColumn("id", cell_id(F.col("gy"), F.col("gx")))
             .checkpoint(eager=True))
    around = F.array(*[F.lit(dy * (1 << 32) + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    links = (dense.select("id", F.explode(around).alias("step"))
             .select("id", (F.col("id") + F.col("step")).alias("other")))
    links = links.join(dense.select(F.col("id").alias("other")), "other", "left_semi")
    cluster_cells = dense.join(connected_components(links.select("id", "other")), "id")
    size = F.lit(cell_size)
    return (cluster_cells.groupBy("component")
            .agg(F.min(F.struct("gy", "gx")).alias("_label"),
                 F.count(F.lit(1)).alias("cells"), F.sum("n").alias("complaints"),
                 (F.sum("n") / F.lit(total)).alias("share"),
                 (F.sum("slat") / F.sum("n")).alias("Latitude"),
                 (F.sum("slon") / F.sum("n")).alias("Longitude"),
                 (F.min("gy") * size).alias("minLatitude"), ((F.max("gy") + 1) * size).alias("maxLatitude"),
                 (F.min("gx") * size).alias("minLongitude"), ((F.max("gx") + 1) * size).alias("maxLongitude"))
            .select(F.concat_ws(":", F.col("_label.gy"), F.col("_label.gx")).alias("cluster"),
                    "cells", "complaints", "share", "Latitude", "Longitude",
                    "minLatitude", "maxLatitude", "minLongitude", "maxLongitude"))


def point_cells(df: DataFrame, size: float) -> DataFrame:
    gy, gx = grid_cell(F.col("Latitude"), F.col("Longitude"), size)
    return df.withColumn("_gy", gy).withColumn("_gx", gx)


def learn_zip_model(training: DataFrame, cell_size: float = 0.002) -> tuple[DataFrame, DataFrame]:
    """Learn where each ZIP lies from labelled points.

    Returns (cell votes, label centres): the majority ZIP of every grid
    cell holding training points (ties to the lower ZIP), and the mean
    point of every ZIP, used for points in cells never seen in training.
    Both are bounded by the area covered and the number of ZIPs.
    """
    cells = point_cells(training, cell_size)
    votes = cells.groupBy("_gy", "_gx", "ZIPCode").agg(F.count(F.lit(1)).alias("_n"))
    best = Window.partitionBy("_gy", "_gx").orderBy(F.col("_n").desc(), F.col("ZIPCode").asc())
    cell_zip = (votes.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
                .select("_gy", "_gx", F.col("ZIPCode").alias("_cell_zip")))
    centres = training.groupBy("ZIPCode").agg(F.avg("Latitude").alias("Latitude"),
                                              F.avg("Longitude").alias("Longitude"))
    return cell_zip, centres


def nearest_of_all(points: DataFrame, centres: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the nearest of ``centres`` over all boroughs.

    ``centres`` has ``ord`` (tie order), ``ZIPCode``, ``Latitude`` and
    ``Longitude``. There is one per ZIP, so all of them fit one array, which
    every task gets as the value of a scalar subquery.
    """
    one_group = centres.withColumns({"BoroughKey": F.lit("*"), "Neighborhood": F.lit(None).cast("string")})
    candidates = centroid_candidates(one_group).select("candidates").scalar()
    best = nearest_candidate(F.col("_candidates"), F.col("Latitude"), F.col("Longitude"))
    return points.withColumn("_candidates", candidates).withColumn(out, best["ZIPCode"]).drop("_candidates")


def predict_zip(points: DataFrame, model: tuple[DataFrame, DataFrame], cell_size: float = 0.002,
                out: str = "predictedZIP") -> DataFrame:
    """Predict a ZIP per point: its cell's majority ZIP, else the nearest ZIP centre."""
    cell_zip, centres = model
    keyed = point_cells(points, cell_size).join(cell_zip, ["_gy", "_gx"], "left")
    with_fallback = nearest_of_all(keyed, centres.withColumn("ord", F.col("ZIPCode")), "_near")
    return (with_fallback.withColumn(out, F.coalesce("_cell_zip", "_near").cast("int"))
            .drop("_gy", "_gx", "_cell_zip", "_near"))


def heatmap_tiles(complaints: DataFrame, taxonomy: DataFrame, lowest: int = 8, highest: int = 18) -> DataFrame:
    """Incidents and severity per web map tile of every zoom level.

    Only the highest level reads incidents; each level above it sums four
    tiles of the one below, so the work beyond the first count is small.
    """
    weights = taxonomy.select(F.col("crimeID").alias("KY_CD"), "Weight")
    located = complaints.where("BORO_NM is not null and Latitude is not null and Longitude is not null")
    size, lat = F.lit(float(1 << highest)), F.radians("Latitude")
    x = F.floor((F.col("Longitude") + 180) / 360 * size)
    y = F.floor((1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / F.lit(math.pi)) / 2 * size)
    tiles = (located.join(weights, "KY_CD").select(x.alias("x"), y.alias("y"), "Weight")
             .where((F.col("x") >= 0) & (F.col("x") < size) & (F.col("y") >= 0) & (F.col("y") < size))
             .groupBy("x", "y").agg(F.count("*").alias("incidents"), F.sum("Weight").alias("severity")))
    zoomed = tiles.select(F.explode(F.sequence(F.lit(lowest), F.lit(highest))).alias("zoom"), "*")
    step = F.pow(F.lit(2.0), F.lit(highest) - F.col("zoom"))
    return (zoomed.groupBy("zoom", F.floor(F.col("x") / step).cast("int").alias("x"),
                           F.floor(F.col("y") / step).cast("int").alias("y"))
            .agg(F.sum("incidents").alias("incidents"), F.sum("severity").alias("severity")))
