"""Nearest-centroid placement against brute force over the whole table."""

import math

from pyspark.sql import functions as F

from citysafe.operators import locate, spatial
from citysafe.sources.tables import read_areas, read_table
from tests.conftest import tables_dir


def _brute(areas, complaint):
    boro, lat, lon = complaint["BORO_NM"], complaint["Latitude"], complaint["Longitude"]
    if lon is None:
        return 0, None
    best = None
    for a in areas:
        if a["BoroughKey"] != boro:
            continue
        d = math.sqrt((lat - a["Latitude"]) * (lat - a["Latitude"])
                      + (lon - a["Longitude"]) * (lon - a["Longitude"]))
        if best is None or d < best[0]:
            best = (d, a["ZIPCode"])
    return (best[1], best[0]) if best else (0, None)


def test_nearest_area_matches_brute_force(spark):
    folder = tables_dir("odd")
    areas_df = read_areas(spark, folder)
    complaints = read_table(spark, folder, "complaints")
    areas = sorted(areas_df.collect(), key=lambda r: r["ord"])
    located = locate.filter_locatable(complaints)
    want = sorted((r["CMPLNT_NUM"], _brute(areas, r)[0]) for r in located.collect())
    for strategy in ("indexed", "per_row", "distinct_points"):
        got = sorted((r["CMPLNT_NUM"], r["ZIPCode"]) for r in
                     locate.nearest_area(complaints, areas_df, strategy).collect())
        assert got == want


def test_row_count_and_repeated_points(spark):
    folder = tables_dir("odd")
    complaints = read_table(spark, folder, "complaints")
    placed = locate.nearest_area(complaints, read_areas(spark, folder))
    assert placed.count() == locate.filter_locatable(complaints).count()
    per_point = placed.groupBy("BORO_NM", "Latitude", "Longitude").agg(F.countDistinct("ZIPCode").alias("z"))
    assert per_point.where(F.col("z") > 1).count() == 0


def test_approx_placement_within_bound(spark):
    folder = tables_dir("sf0.001")
    areas_df = read_areas(spark, folder)
    complaints = read_table(spark, folder, "complaints")
    areas = {r["ZIPCode"]: r for r in areas_df.collect()}
    ordered = sorted(areas.values(), key=lambda r: r["ord"])
    rows = spatial.approx_nearest_area(complaints, areas_df).collect()
    assert len(rows) == locate.filter_locatable(complaints).count()
    boro = {r["CMPLNT_NUM"]: r["BORO_NM"] for r in complaints.collect()}
    for r in rows:
        exact_zip, exact_d = _brute(ordered, {"BORO_NM": boro[r["CMPLNT_NUM"]], "Latitude": r["Latitude"],
                                              "Longitude": r["Longitude"]})
        if exact_d is None:
            assert r["ZIPCode"] == 0
            continue
        a = areas[r["ZIPCode"]]
        d = math.hypot(r["Latitude"] - a["Latitude"], r["Longitude"] - a["Longitude"])
        assert d <= exact_d + 0.002 + 1e-12
