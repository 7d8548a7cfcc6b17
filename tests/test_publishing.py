"""Nowcasts, patrol posts, released incidents, rank ranges and lighter boundaries, on rows made up for the test."""

import datetime as dt
import glob
import json
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from citysafe.operators import patrols, patterns, scoring, simplify
from citysafe.sources.geojson import write_geojson_layers
from tests.fixtures import areas_df, taxonomy_df

CODES = {1: (10, 6), 2: (10, 6), 3: (20, 9), 4: (30, 8), 5: (40, 3)}
SCHEMA = "CMPLNT_FR_DT timestamp, RPT_DT timestamp, KY_CD int, BORO_NM string, Latitude double, Longitude double"


def scattered(seed, n=900):
    rng, rows = random.Random(seed), []
    for _ in range(n):
        start = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randint(-40, 300))
        y, x = rng.gauss(0, 0.02), rng.gauss(-70, 0.02)
        if rng.random() < 0.3:
            y, x = 0.0, -70.0
        if rng.random() < 0.05:
            y, x = rng.choice([(95.0, 0.0), (None, 1.0), (-60.25, 179.5), (90.0, -180.0), (float("nan"), 0.0)])
        rows.append((start, max(start + dt.timedelta(days=int(rng.expovariate(0.03))), dt.datetime(2024, 1, 1)),
                     rng.choice([1, 2, 3, 4, 5, 99, None]), rng.choice(["NORTH", "?", None]), y, x))
    return rows


def usable(rows):
    return [r for r in rows if r[2] in CODES and r[3] and r[4] is not None and -90 <= r[4] <= 90]


def test_posts_are_chosen_greedily(spark):
    rows = scattered(1)
    cells = Counter(), Counter()
    for r in usable(rows):
        at = int(np.floor(r[4] * 256)), int(np.floor(r[5] * 256))
        cells[0][at] += 1
        cells[1][at] += CODES[r[2]][1]
    want = []
    while any(cells[1].values()) and len(want) < 20:
        places = {(y + i, x + j) for y, x in cells[1] for i in (-1, 0, 1) for j in (-1, 0, 1)}

        def near(p):
            return [(p[0] + i, p[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]

        best = min(places, key=lambda p: (-sum(cells[1][q] for q in near(p)), p))
        want.append((len(want) + 1, (best[0] + 0.5) / 256, (best[1] + 0.5) / 256, *(sum(c[q] for q in near(best)) for c in cells)))
        for q in near(best):
            cells[0][q] = cells[1][q] = 0
    df = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in patrols.patrol_posts(df, taxonomy_df(spark)).collect()] == want
    assert [tuple(r) for r in patrols.patrol_posts(df, taxonomy_df(spark), 3).collect()] == want[:3]
    few = patrols.patrol_posts(df.where("Latitude < -50"), taxonomy_df(spark)).collect()
    assert len(few) == 1 and patrols.patrol_posts(df.limit(0), taxonomy_df(spark)).count() == 0


def test_released_cells_stand_for_ten_places(spark):
    rows = scattered(2)
    places, where = {(r[4], r[5]) for r in usable(rows)}, {}
    for level in range(11, -1, -1):
        groups = {}
        for p in places - where.keys():
            groups.setdefault(tuple(int(np.floor(v * 2 ** level)) for v in p), []).append(p)
        for cell, members in groups.items():
            if len(members) >= 10:
                where.update({p: ((cell[0] + 0.5) / 2 ** level, (cell[1] + 0.5) / 2 ** level, 1 / 2 ** level) for p in members})
    want = Counter((CODES[r[2]][0], r[1].date().replace(day=1), *where[r[4:]]) for r in usable(rows) if r[4:] in where)
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter(map(tuple, patrols.release_incidents(df, taxonomy_df(spark)).collect()))
    assert got == want and len({w[2] for w in where.values()}) > 2 and len(where) < len(places)
    twice = Counter(map(tuple, patrols.release_incidents(df.unionAll(df), taxonomy_df(spark)).collect()))
    assert twice == Counter({k: 2 * n for k, n in want.items()})


def test_nowcast_laws(spark):
    df = spark.createDataFrame(scattered(3), SCHEMA)
    once, twice = ({(r.crimeID, r.month): (r.reported, r.expected) for r in patterns.nowcast_incidents(x, taxonomy_df(spark)).collect()}
                   for x in (df, df.unionAll(df)))
    assert {k: (2 * n, 2 * e) for k, (n, e) in once.items()} == twice
    assert all(e >= n for n, e in once.values()) and any(e > n for n, e in once.values())
    assert all(e == n for (_, month), (n, e) in once.items() if month == dt.date(2024, 1, 1))


def test_growth_of_late_reports(spark):
    # Half of January's incidents came a month late, so February's should double.
    months = [dt.datetime(2024, m, 5) for m in (1, 2)]
    rows = [(months[0], months[0])] * 4 + [(months[0], months[1])] * 4 + [(months[1], months[1])] * 3
    df = spark.createDataFrame([(*r, 1, "NORTH", 0.0, 0.0) for r in rows], SCHEMA)
    found = patterns.nowcast_incidents(df, taxonomy_df(spark)).orderBy("month").collect()
    assert [tuple(r) for r in found] == [(10, dt.date(2024, 1, 1), 8, 8.0), (10, dt.date(2024, 2, 1), 3, 6.0)]


def test_equal_scores_share_a_rank(spark):
    cells = {(10, 10001): 1, (10, 10002): 3, (10, 10003): 1, (20, 10001): 5, (20, 10002): 1, (20, 0): 9}
    incidents = spark.createDataFrame([k for k, n in cells.items() for _ in range(n)], "crimeID int, ZIPCode int")
    got = {r.ZIPCode: (r.rank, r.best, r.worst) for r in scoring.rank_robustness(incidents, taxonomy_df(spark), areas_df(spark)).collect()}
    # Terms: category 10 counts twice. 10003 scores 100, 10001 85, 10002 60.
    assert got == {10003: (1, 1, 1), 10001: (2, 2, 2), 10002: (3, 3, 3)}


def wavy_ring(rng, n):
    angle = np.linspace(0, 2 * np.pi, n, endpoint=False)
    radius = 0.02 + 0.004 * np.sin(9 * angle) + rng.normal(0, 0.0003, n)
    ring = np.column_stack([np.cos(angle), np.sin(angle)]) * radius[:, None]
    return np.vstack([ring, ring[:1]])


RINGS = {
    "wavy": wavy_ring(np.random.default_rng(4), 700),
    "tiny": wavy_ring(np.random.default_rng(5), 90) / 1000,
    "line": np.array([[0, 0], [1, 0], [2, 0], [1, 0], [0, 0]]) / 1e4,
    "back and forth": np.array([[0, 0], [1, 1], [0, 0], [1, 1], [0, 0]]) / 1e4,
    "still": np.zeros((6, 2)),
    "point": np.ones((1, 2)),
}


@pytest.mark.parametrize("name", RINGS)
def test_vertices_left_out_lie_within_a_pixel(name):
    ring = RINGS[name]
    pixels = [simplify.pixel_degrees(z) for z in simplify.ZOOMS]
    corners = min(3, len(np.unique(ring, axis=0)))
    for pixel, kept in zip(pixels, simplify.kept_vertices(ring, pixels)):
        assert kept[0] == 0 and kept[-1] == len(ring) - 1 and (np.diff(kept) > 0).all()
        assert len(np.unique(ring[kept], axis=0)) >= corners
        for i, j in zip(kept[:-1], kept[1:]):
            assert (simplify.segment_distances(ring[i:j + 1], ring[i], ring[j]) <= pixel).all()
        assert len(kept) <= max(4, len(simplify.spaced_vertices(ring, pixel)))


def test_every_zoom_level_is_a_document(spark, scratch):
    shapes = spark.createDataFrame([("0;0;1;0;1;1;0;1", 7), ("0;0;1;0;1;1;0;1", 7), ("0;0;1", 8), ("0;0; 2;0;2;2;0;0;", None)],
                                   "coordinates string, postalcode int")
    rings = simplify.simplify_boundaries(shapes)
    square, triangle = [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]], [[0, 0], [2, 0], [2, 2], [0, 0]]
    assert Counter((r.ZIPCode, r.zoom, str(r.coordinates)) for r in rings.collect()) == Counter(
        {(c, z, str(np.array(p, float).tolist())): n for c, p, n in ((7, square, 2), (None, triangle, 1)) for z in range(8, 19)})
    for folder, found in (("some", rings), ("none", rings.where(F.lit(False)))):
        write_geojson_layers(simplify.layer_features(found), f"{scratch}/{folder}", "zoom", simplify.ZOOMS)
        for zoom in range(8, 19):
            (document,) = glob.glob(f"{scratch}/{folder}/zoom={zoom}/part-*")
            with open(document) as file:
                assert len(json.load(file)["features"]) == (3 if folder == "some" else 0)
