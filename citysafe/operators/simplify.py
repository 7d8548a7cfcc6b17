"""Lighter boundary rings for each zoom level of a web map.

A ring is split at the vertex that lies farthest from the line between its
ends, then each part likewise (Douglas-Peucker). That gives every vertex the
distance by which the ring would be off without it, once for all zoom levels;
a level keeps the vertices whose distance is more than a pixel. Three corners
always stay, so no ring collapses.

On rare rings, thinning out vertices by spacing alone leaves fewer of them.
Such a level uses that instead, so no ring is larger than its thinned form as
long as that has three corners.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysafe.functions.rings import ring_to_numbers

ZOOMS = range(8, 19)
TILE_PIXELS = 256


def pixel_degrees(zoom: int) -> float:
    """Width of a map pixel in degrees of longitude."""
    return 360 / (TILE_PIXELS * 2 ** zoom)


def segment_distances(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Planar distance of each point to the segment from ``a`` to ``b``."""
    along = b - a
    length = along @ along
    share = np.clip((points - a) @ along / length, 0, 1) if length else np.zeros(len(points))
    return np.hypot(*(points - a - share[:, None] * along).T)


def vertex_errors(points: np.ndarray, finest: float = 0.0) -> np.ndarray:
    """Per vertex, the tolerance from which on it may go; infinite for the ends and two more corners.

    Those that may go at ``finest`` already count as 0.
    """
    last = len(points) - 1
    errors = np.zeros(last + 1)
    errors[[0, last]] = np.inf
    open_parts = [(0, last, np.inf)]
    corners = 2
    while open_parts:
        i, j, limit = open_parts.pop()
        if j - i < 2:
            continue
        inner = points[i + 1:j]
        away = segment_distances(inner, points[i], points[j])
        at = int(away.argmax())
        error = min(limit, away[at])
        if corners and away[at] > 0:
            corners, error = corners - 1, np.inf
        elif corners:
            # On a straight line any other place is a corner.
            other = (inner != points[i]).any(1) & (inner != points[j]).any(1)
            if other.any():
                at, error, corners = int(other.argmax()), np.inf, corners - 1
        if error <= finest:
            continue
        errors[i + 1 + at] = error
        parts = [(i, i + 1 + at, error), (i + 1 + at, j, error)]
        if corners:
            # The part that strays most gives the next corner.
            parts.sort(key=lambda p: segment_distances(points[p[0]:p[1] + 1], points[p[0]], points[p[1]]).max())
        open_parts += parts
    return errors


def spaced_vertices(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Places of the vertices left when those within ``tolerance`` of the last one kept go; the ends stay."""
    kept, (x, y) = [0], points[0]
    for i, (u, v) in enumerate(points[1:-1].tolist(), 1):
        if math.hypot(u - x, v - y) > tolerance:
            kept.append(i)
            x, y = u, v
    return np.array(kept + [len(points) - 1] * (len(points) > 1))


def _corners(points: np.ndarray) -> int:
    return len(np.unique(points, axis=0))


def kept_vertices(points: np.ndarray, tolerances: list[float]) -> list[np.ndarray]:
    """For each tolerance, the places of the vertices to keep, ascending."""
    errors = vertex_errors(points, min(tolerances))
    result = []
    for tolerance in tolerances:
        kept = np.flatnonzero(errors > tolerance)
        if len(kept) > 4:
            spaced = spaced_vertices(points, tolerance)
            if len(spaced) < len(kept) and _corners(points[spaced]) >= 3:
                kept = spaced
        result.append(kept)
    return result


@F.pandas_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
def _kept_per_zoom(xs: pd.Series, ys: pd.Series) -> pd.Series:
    tolerances = [pixel_degrees(z) for z in ZOOMS]
    return pd.Series([[k.astype(np.int32) for k in kept_vertices(np.column_stack(xy).astype(float), tolerances)]
                      for xy in zip(xs, ys)], dtype=object)


def closed_ring(points: Column) -> Column:
    """The ring with its first vertex once more at the end, unless it ends there already."""
    return F.when(points[0] == F.element_at(points, -1), points).otherwise(F.concat(points, F.slice(points, 1, 1)))


def simplify_boundaries(shapes: DataFrame) -> DataFrame:
    """``ZIPCode``, ``zoom`` and ``coordinates`` of every numeric ring at every zoom level; repeated rows stay."""
    rings = (shapes.select(F.col("postalcode").alias("ZIPCode"), ring_to_numbers(F.col("coordinates"))[0][0].alias("points"))
             .where("points is not null").withColumn("points", closed_ring(F.col("points"))))
    xs, ys = [F.transform("points", lambda p: p[i]) for i in (0, 1)]
    levels = rings.withColumn("levels", _kept_per_zoom(xs, ys)).select(
        "ZIPCode", "points", F.posexplode_outer("levels").alias("level", "kept"))
    return levels.select("ZIPCode", (F.col("level") + ZOOMS.start).alias("zoom"),
                         F.transform("kept", lambda i: F.get("points", i)).alias("coordinates"))


def layer_features(rings: DataFrame) -> DataFrame:
    """One GeoJSON Feature per simplified ring, with its ``zoom``."""
    return rings.select("zoom", F.lit("Feature").alias("type"),
                        F.struct(F.lit("MultiPolygon").alias("type"),
                                 F.array(F.array("coordinates")).alias("coordinates")).alias("geometry"),
                        F.struct("ZIPCode").alias("properties"))
