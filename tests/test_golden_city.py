"""The hand-worked city: placement, recoding, scores, summaries, report, classes."""

import pytest

from citysafe.operators import classify, locate, scoring, summaries
from citysafe.plans.jobs import report_from_cells
from tests import fixtures as fx


@pytest.fixture(scope="module")
def city(spark):
    return {"areas": fx.areas_df(spark), "taxonomy": fx.taxonomy_df(spark),
            "complaints": fx.complaints_df(spark), "shapes": fx.shapes_df(spark)}


@pytest.mark.parametrize("strategy", ["indexed", "per_row", "distinct_points"])
def test_placement_matches_hand_worked_zips(city, strategy):
    placed = locate.nearest_area(city["complaints"], city["areas"], strategy).collect()
    assert len(placed) == 16
    want = sorted((r[0], r[6]) for r in fx.COMPLAINTS if r[3] is not None and r[4] is not None)
    got = sorted((r["CMPLNT_NUM"], r["ZIPCode"]) for r in placed)
    assert got == want


def test_incidents_and_cells(city):
    incidents = locate.prepare_incidents(city["complaints"], city["areas"], city["taxonomy"])
    assert incidents.count() == 14
    cells = {(r["crimeID"], r["ZIPCode"]): r["X_n_i"] for r in scoring.cell_counts(incidents).collect()}
    assert cells == {(30, 10001): 1, (30, 20002): 1, (20, 0): 1, (20, 10002): 2, (20, 20001): 3,
                     (10, 10001): 2, (10, 10002): 3, (10, 10003): 1}


@pytest.mark.parametrize("fanout,expected", [
    (True, {0: 100.0, 10001: 80.0, 10002: 45.0, 10003: 100.0, 20001: 10.0, 20002: None}),
    (False, {0: 100.0, 10001: 85.0, 10002: 47.5, 10003: 100.0, 20001: 10.0, 20002: None}),
])
def test_scores(city, fanout, expected):
    incidents = locate.prepare_incidents(city["complaints"], city["areas"], city["taxonomy"])
    got = {r["ZIPCode"]: r["Safety_Score"] for r in
           scoring.area_scores(incidents, city["taxonomy"], fanout).collect()}
    assert got.keys() == expected.keys()
    for z, v in expected.items():
        if v is None:
            assert got[z] is None
        else:
            assert got[z] == pytest.approx(v, abs=1e-9)


@pytest.mark.parametrize("fanout,expected", [
    (True, {"Delta": 1, "Beta": 2, "Gamma": 3, "Alpha": 13}),
    (False, {"Delta": 1, "Beta": 1, "Gamma": 3, "Alpha": 8}),
])
def test_neighborhood_counts(city, fanout, expected):
    incidents = locate.prepare_incidents(city["complaints"], city["areas"], city["taxonomy"])
    got = summaries.counts_by_neighborhood(incidents, city["taxonomy"], city["areas"], fanout).collect()
    assert {r["Neighborhood"]: r["Crimes_Count"] for r in got} == expected


@pytest.mark.parametrize("fanout,expected", [
    (True, {"THEFT": 12, "ASSAULT": 6, "ARSON": 2}),
    (False, {"THEFT": 6, "ASSAULT": 6, "ARSON": 2}),
])
def test_category_counts(city, fanout, expected):
    incidents = locate.prepare_incidents(city["complaints"], city["areas"], city["taxonomy"])
    got = summaries.counts_by_category(incidents, city["taxonomy"], fanout).collect()
    assert {r["Crime_Type"]: r["Crimes_Count"] for r in got} == expected


def _report(city):
    incidents = locate.prepare_incidents(city["complaints"], city["areas"], city["taxonomy"])
    cells = scoring.cell_counts(incidents)
    return report_from_cells(cells, city["taxonomy"], city["areas"], city["shapes"])


def test_report_rows_per_ring(city):
    rows = _report(city).collect()
    per_zip = {}
    for r in rows:
        per_zip[r["ZIPCode"]] = per_zip.get(r["ZIPCode"], 0) + 1
    assert per_zip == {10001: 2, 10002: 1, 20001: 1, 20002: 1}
    rings = sorted(r["coordinates"] for r in rows if r["ZIPCode"] == 10001)
    assert rings == ["[[[[2,0],[3,0],[3,1],[2,0]]]]", "[[[[4,0],[5.50,0],[5,1],[4,0]]]]"]


def test_quantile_classes_and_legend(city):
    report = _report(city)
    breaks = [tuple(r) for r in classify.quantile_breaks(report, k=4).orderBy("class").collect()]
    assert [b[0] for b in breaks] == [0, 1, 2]
    assert [b[1] for b in breaks] == pytest.approx([36.25, 62.5, 80.0])
    classes = sorted((r["ZIPCode"], r["class"]) for r in
                     classify.quantile_classes(report, k=4).collect())
    assert classes == [(10001, 2), (10001, 2), (10002, 1), (20001, 0), (20002, None)]
    legend = [tuple(r) for r in classify.class_legend(report, k=4).orderBy("class").collect()]
    assert [x[1:] for x in legend] == [pytest.approx((10.0, 36.25)), pytest.approx((36.25, 62.5)),
                                       pytest.approx((62.5, 80.0))]


def test_quarantine_reasons(city):
    got = sorted((r["CMPLNT_NUM"], r["reason"]) for r in
                 locate.quarantine_complaints(city["complaints"], city["taxonomy"]).collect())
    assert got == [(15, "unknown_code"), (16, "unknown_code"), (17, "no_borough"), (18, "no_latitude")]
