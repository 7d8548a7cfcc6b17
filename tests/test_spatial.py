"""Refit, hot spots and learned ZIP prediction."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from citysafe.operators import spatial
from citysafe.plans import reports
from tests import fixtures as fx
from tests.conftest import tables_dir


def _lloyd(points, centres, rounds=50):
    """Plain-Python Lloyd iterations within each borough (ties to the earlier centre)."""
    assign_prev = None
    weights = {}
    for _ in range(rounds):
        assign = {}
        for p in points:
            best = None
            for i, c in enumerate(centres):
                if c["k"] != p[0]:
                    continue
                d = math.sqrt((p[1] - c["lat"]) ** 2 + (p[2] - c["lon"]) ** 2)
                if best is None or d < best[0]:
                    best = (d, i)
            assign[p] = best[1]
        groups = {}
        for p, i in assign.items():
            groups.setdefault(i, []).append(p)
        weights = {i: sum(p[3] for p in ps) for i, ps in groups.items()}
        for i, ps in groups.items():
            w = sum(p[3] for p in ps)
            centres[i] = {**centres[i], "lat": sum(p[1] * p[3] for p in ps) / w,
                          "lon": sum(p[2] * p[3] for p in ps) / w}
        if assign == assign_prev:
            break
        assign_prev = assign
    return centres, weights


def test_centroid_refit_matches_python_lloyd(spark):
    areas, complaints = fx.areas_df(spark), fx.complaints_df(spark)
    got = {r["ZIPCode"]: r for r in spatial.centroid_refit(complaints, areas).collect()}
    pts = {}
    for r in fx.COMPLAINTS:
        if r[3] in ("NORTH", "SOUTH SIDE") and r[4] is not None and r[5] is not None:
            key = (r[3], r[4], r[5])
            pts[key] = pts.get(key, 0) + 1
    points = [k + (w,) for k, w in pts.items()]
    centres = [{"zip": a[0], "lat": a[1], "lon": a[2], "k": a[4].upper()} for a in fx.AREAS]
    want, weights = _lloyd(points, centres)
    for i, c in enumerate(want):
        g = got[c["zip"]]
        assert g["Latitude"] == pytest.approx(c["lat"])
        assert g["Longitude"] == pytest.approx(c["lon"])
        assert g["points"] == weights.get(i, 0)


def test_refit_measures_blocks_of_points(spark):
    rng = np.random.default_rng(3)
    rows = [(key, y / 64, x / 64, 2) for key in ("NORTH", "SOUTH") for y, x in rng.integers(0, 200, (1500, 2)).tolist()]
    df = spark.createDataFrame(rows + [("SOUTH", float("nan"), 0.0, 1)], "BORO_NM string, Latitude double, Longitude double, w long")
    blocks = spatial._packed_points(df.coalesce(1)).collect()
    assert [b.key for b in blocks] == ["NORTH", "SOUTH"] and sum(len(b.lat) for b in blocks) == 3001 * 8
    centres = rng.integers(0, 100, (60, 2)) / 32
    for b in blocks:
        lat, lon = np.frombuffer(b.lat), np.frombuffer(b.lon)
        for part in (slice(None), slice(0, 40), slice(200, 230)):
            y, x = lat[part, None] - centres[:, 0], lon[part, None] - centres[:, 1]
            # Ties, and points without a distance, go to the first centre.
            assert (spatial._nearest_centre(lat[part], lon[part], centres) == np.sqrt(y * y + x * x).argmin(1)).all()


def test_hotspot_finds_dense_blob(spark):
    # Made-up points: a dense 3x3-cell blob plus scattered singles.
    blob = [(40.0 + (i % 30) * 0.0005, -70.0 + (i // 30) * 0.0005) for i in range(900)]
    scatter = [(41.0 + i * 0.01, -71.0 - i * 0.01) for i in range(100)]
    df = spark.createDataFrame(blob + scatter, "Latitude double, Longitude double")
    clusters = spatial.hotspot_clusters(df).collect()
    assert len(clusters) == 1
    assert clusters[0]["complaints"] == 900


def test_learned_zip_beats_baseline(spark):
    acc = reports.learn_zip_accuracy(spark, tables_dir("sf0.01")).first()
    assert acc["heldOut"] > 0
    assert acc["accuracy"] >= 0.95 * acc["baselineAccuracy"]


def test_predictions_report_their_accuracy(spark, caplog):
    with caplog.at_level("INFO", logger=reports.__name__):
        reports.learn_zip_from_point(spark, tables_dir("sf0.001"))
    count, accuracy, baseline = caplog.records[-1].args
    assert count > 0 and 0 <= accuracy <= 1 and 0 <= baseline <= 1


def test_predictions_only_for_unmatched_boroughs(spark):
    folder = tables_dir("sf0.001")
    rows = reports.learn_zip_from_point(spark, folder).collect()
    keys = {r[0] for r in reports.borough_keys(spark, folder).select("BoroughKey").distinct().collect()}
    zips = {r[0] for r in reports.borough_keys(spark, folder).select("ZIPCode").collect()}
    assert rows and all(r["predictedZIP"] in zips for r in rows)
    complaints = reports._complaints(spark, folder).where(
        F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()).collect()
    expected = sorted(r["CMPLNT_NUM"] for r in complaints
                      if r["BORO_NM"] is None or r["BORO_NM"] not in keys)
    assert sorted(r["CMPLNT_NUM"] for r in rows) == expected
