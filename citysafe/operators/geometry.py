"""Boundary rings, the scored report and GeoJSON features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysafe.functions.rings import coordinates_to_numbers, ring_problem, ring_to_coordinates


def ring_coordinates(shapes: DataFrame) -> DataFrame:
    """Each boundary row with its ring rewritten as nested JSON array text."""
    return shapes.select("postalcode", "geometry",
                         ring_to_coordinates(F.col("coordinates")).alias("coordinates"))


def project_polygons(shapes: DataFrame) -> DataFrame:
    """Boundary rows as polygon rows keyed by ZIP: type, coordinates, ZIPCode."""
    return shapes.select(F.col("geometry").alias("type"),
                         ring_to_coordinates(F.col("coordinates")).alias("coordinates"),
                         F.col("postalcode").alias("ZIPCode"))


def attach_polygons(table: DataFrame, polygons: DataFrame) -> DataFrame:
    """Pair each ZIP row with every ring of its ZIP; ZIPs without a ring drop.

    Rings are few (one or a few per ZIP) but can be long texts; the
    planner broadcasts them only while their estimated size is under the
    broadcast threshold.
    """
    rings = polygons.where(F.col("ZIPCode").isNotNull())
    return table.join(rings, "ZIPCode", "inner")


def base_map(areas: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every ZIP centroid with each of its rings, before any scoring."""
    dims = areas.select("ZIPCode", "Neighborhood", "Borough")
    return attach_polygons(dims, project_polygons(shapes)).select(
        "ZIPCode", "Neighborhood", "Borough", "type", "coordinates")


def malformed_rings(shapes: DataFrame) -> DataFrame:
    """Boundary rows whose ring cannot become numbers, with the first reason."""
    return (shapes.select("postalcode", "geometry",
                          ring_problem(F.col("coordinates")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def geojson_features(report: DataFrame) -> DataFrame:
    """One GeoJSON Feature row per report row.

    The ring text is parsed into numbers; properties are the ZIP and its
    score (a NULL score stays NULL, written as JSON null).
    """
    return report.select(
        F.lit("Feature").alias("type"),
        F.struct(F.col("type").alias("type"),
                 coordinates_to_numbers(F.col("coordinates")).alias("coordinates")
                 ).alias("geometry"),
        F.struct(F.col("ZIPCode").cast("int").alias("ZIPCode"),
                 F.col("Safety_Score").cast("double").alias("Safety_Score")).alias("properties"),
    )

