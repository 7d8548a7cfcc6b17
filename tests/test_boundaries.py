"""Placement against boundaries, and publishing them as a whole."""

import random

import pytest
from pyspark.sql import functions as F

from citysafe.operators import boundaries
from citysafe.plans import jobs, reports
from citysafe.sources.published import read_published
from citysafe.sources.tables import read_table
from tests.conftest import tables_dir
from tests.fixtures import shapes_df


def inside(ring, x, y):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            odd = not odd
    return odd


def parsed(shapes):
    rings = []
    for row in shapes.where("postalcode is not null and coordinates is not null").collect():
        try:
            numbers = [float(t) for t in row.coordinates.rstrip(";").split(";")]
        except ValueError:
            continue
        if len(numbers) % 2 == 0:
            rings.append((row.postalcode, list(zip(numbers[::2], numbers[1::2]))))
    return rings


def test_enclosing_codes_equal_a_test_of_all_rings(spark):
    rng = random.Random(3)
    texts = [("0;0;8;0;8;8;0;8;0;0", 1), ("1;1;2;1;2;2;1;2", 1), ("0;0;9;9;9;0;0;9", 2),  # made-up rings: closed, open, crossing itself
             ("-170;-80;170;-80;170;80;-170;80;", 3), ("3;3;3;3", 4), ("5;5", 5), ("1;2;3", 6), ("a;b;c;d", 7), (None, 8), ("0;0;1;0;1;1", None)]
    for code in range(20, 60):
        x, y = rng.uniform(0, 9), rng.uniform(0, 9)
        texts.append((";".join(f"{x + rng.uniform(-1, 1):.3f};{y + rng.uniform(-1, 1):.3f}" for _ in range(rng.randint(3, 40))), code))
    shapes = spark.createDataFrame([("Polygon", text, code) for text, code in texts * 2], "geometry string, coordinates string, postalcode int")
    rings = parsed(shapes)
    points = [(i, rng.uniform(-1, 10), rng.uniform(-1, 10)) for i in range(3000)] + [(-1, 200.0, 95.0), (-2, None, 1.0), (-3, 1.0, None)]
    df = spark.createDataFrame(points, "id int, Latitude double, Longitude double")
    rows = boundaries.enclosing_codes(df, shapes).collect()
    assert len(rows) == len(points)
    for row in rows:
        known = row.Latitude is not None and row.Longitude is not None
        assert row.enclosing == sorted({c for c, ring in rings if inside(ring, row.Longitude, row.Latitude)} if known else [])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_boundary_placement_of_complaints(spark, scale):
    rings = parsed(read_table(spark, tables_dir(scale), "shapes"))
    rows = reports.boundary_placement(spark, tables_dir(scale)).collect()
    placed = reports.nearest_area(spark, tables_dir(scale)).collect()
    assert sorted(map(repr, ((r.CMPLNT_NUM, r.ZIPCode) for r in rows))) == sorted(map(repr, ((r.CMPLNT_NUM, r.ZIPCode) for r in placed)))
    for row in rows[::7]:
        want = sorted({c for c, ring in rings if inside(ring, row.Longitude, row.Latitude)}) if row.Longitude is not None else []
        assert (row.enclosing, row.agrees) == (want, row.ZIPCode in want)


def test_points_without_any_ring(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "Latitude double, Longitude double")
    assert boundaries.enclosing_codes(points, shapes_df(spark).limit(0)).first().enclosing == []


def test_a_malformed_ring_leaves_the_published_polygons(spark, scratch):
    shapes = shapes_df(spark)
    with pytest.raises(FileNotFoundError):
        read_published(spark, f"{scratch}/map")
    jobs.publish_boundaries(shapes, f"{scratch}/map")
    before = sorted(map(repr, read_published(spark, f"{scratch}/map").collect()))
    assert len(before) == shapes.count()
    bad = spark.createDataFrame([("Polygon", "1;2;3", 70707), ("Polygon", None, None)], shapes.schema)
    with pytest.raises(ValueError, match="without postal code, 70707"):
        jobs.publish_boundaries(shapes.unionByName(bad), f"{scratch}/map")
    assert sorted(map(repr, read_published(spark, f"{scratch}/map").collect())) == before
    jobs.publish_boundaries(shapes.where(F.col("postalcode") == 10001), f"{scratch}/map")
    assert read_published(spark, f"{scratch}/map").count() == 2
