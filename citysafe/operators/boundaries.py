"""Which ZIP boundaries enclose a point, and what that says about its placement.

Rings are cut up once along a grid. A cell that no edge crosses lies wholly
inside or outside a ring, so only its answer is kept. In the other cells a
point is tested by the even-odd rule, against the edges of its own grid row.
Points meet the rings of their cell only. The grid is sized by the rings, to
about ``CELLS_PER_RING`` cells each, and its table grows with them alone; the
planner sends it to every task while it is small and otherwise joins by cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysafe.functions.rings import ring_to_numbers
from citysafe.operators.locate import filter_locatable, place_complaints

CELLS_PER_RING = 64
#: A ring spans at most so many cells in one direction.
MOST_ACROSS = 256
#: Edges this close to a cell, in degrees, count as crossing it.
SLACK = 1e-9


def numeric_rings(shapes: DataFrame) -> DataFrame:
    """``postalcode`` and ``points``, an array of [x, y], of every boundary row that has both; repeats count once."""
    points = ring_to_numbers(F.col("coordinates"))[0][0]
    return (shapes.where("postalcode is not null").select("postalcode", "coordinates").distinct()
            .select("postalcode", points.alias("points")).where("points is not null"))


def _odd_crossings(edges: Column, x: Column, y: Column) -> Column:
    """Whether a ray from the point towards greater x crosses an odd number of edges."""
    def crossed(e: Column) -> Column:
        at = (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return ((e["y1"] > y) != (e["y2"] > y)) & (x < at)

    return F.size(F.filter(edges, crossed)) % 2 == 1


def grid_size(rings: DataFrame) -> float:
    """Side of a cell in degrees, from the rings' bounding boxes."""
    sides = [F.array_max(F.transform("points", lambda p: p[i])) - F.array_min(F.transform("points", lambda p: p[i])) for i in (0, 1)]
    width, height = sides
    area, longest, n = rings.select(width.alias("w"), height.alias("h")).agg(
        F.sum(F.col("w") * F.col("h")), F.max(F.greatest("w", "h")), F.count("*")).first()
    return max((area / (n * CELLS_PER_RING)) ** 0.5, longest / MOST_ACROSS, 1e-6) if n else 1.0


def ring_cells(rings: DataFrame, size: float) -> DataFrame:
    """Per grid cell (``col``, ``row``), the rings that reach into it: postal code and edges to test, none if all inside."""
    def cell(value: Column) -> Column:
        return F.floor(value / size).cast("long")

    points = F.col("points")
    following = F.concat(F.slice(points, F.lit(2), F.greatest(F.size(points) - 1, F.lit(0))), F.slice(points, 1, 1))
    edge = F.arrays_zip(points.alias("a"), following.alias("b"))
    edges = rings.withColumn("ring", F.monotonically_increasing_id()).select(
        "ring", "postalcode", F.explode(edge).alias("e")).select(
        "ring", "postalcode", F.struct(F.col("e.a")[0].alias("x1"), F.col("e.a")[1].alias("y1"),
                                       F.col("e.b")[0].alias("x2"), F.col("e.b")[1].alias("y2")).alias("edge"))
    low, high = F.least("edge.y1", "edge.y2"), F.greatest("edge.y1", "edge.y2")
    rows = edges.withColumn("row", F.explode(F.sequence(cell(low - SLACK), cell(high + SLACK)))).groupBy(
        "ring", "postalcode", "row").agg(F.collect_list("edge").alias("edges"))
    left = F.array_min(F.transform("edges", lambda e: F.least(e["x1"], e["x2"])))
    right = F.array_max(F.transform("edges", lambda e: F.greatest(e["x1"], e["x2"])))
    cells = rows.withColumn("col", F.explode(F.sequence(cell(left - SLACK), cell(right + SLACK))))
    x0, x1 = F.col("col") * size - SLACK, (F.col("col") + 1) * size + SLACK
    touched = F.exists("edges", lambda e: (F.least(e["x1"], e["x2"]) <= x1) & (F.greatest(e["x1"], e["x2"]) >= x0))
    centre = _odd_crossings(F.col("edges"), (F.col("col") + 0.5) * size, (F.col("row") + 0.5) * size)
    ahead = F.filter("edges", lambda e: F.greatest(e["x1"], e["x2"]) >= x0)
    return (cells.withColumn("touched", touched).where(F.col("touched") | centre)
            .groupBy("col", "row").agg(F.collect_list(F.struct(
                "postalcode", "touched", F.when(F.col("touched"), ahead).alias("edges"))).alias("rings")))


def enclosing_codes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add ``enclosing``: postal codes, ascending, with a ring around the row's point; none without a point."""
    rings = numeric_rings(shapes)
    size = grid_size(rings)
    cells = ring_cells(rings, size)
    x, y = F.col("Longitude"), F.col("Latitude")
    placed = points.join(cells, (F.floor(x / size) == F.col("col")) & (F.floor(y / size) == F.col("row")), "left")
    around = F.filter("rings", lambda r: ~r["touched"] | _odd_crossings(r["edges"], x, y))
    codes = F.array_sort(F.array_distinct(F.transform(around, lambda r: r["postalcode"])))
    return placed.withColumn("enclosing", F.coalesce(codes, F.array().cast("array<int>"))).drop("col", "row", "rings")


def boundary_placement(complaints: DataFrame, areas: DataFrame, shapes: DataFrame) -> DataFrame:
    """Each placeable complaint's nearest-centroid ZIP beside the ZIPs whose boundaries enclose it."""
    placed = place_complaints(filter_locatable(complaints), areas).select("CMPLNT_NUM", "Latitude", "Longitude", "ZIPCode")
    return enclosing_codes(placed, shapes).withColumn("agrees", F.array_contains("enclosing", F.col("ZIPCode")))
