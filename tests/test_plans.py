"""Plan shape: no Python in the hot path, no Cartesian products, pushed-down scans."""

from citysafe.plans import reports
from tests.conftest import tables_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_complaint_scan_reads_only_needed_columns(spark):
    plan = _plan(reports.prepare_incidents(spark, tables_dir("sf0.001")))
    assert "OFNS_DESC" not in plan and "ADDR_PCT_CD" not in plan
    assert "PushedFilters: [IsNotNull(BORO_NM), IsNotNull(Latitude)" in plan


def test_zip_model_searches_centres_without_a_join(spark):
    assert "NestedLoop" not in _plan(reports.learn_zip_accuracy(spark, tables_dir("sf0.001")))


def test_distance_to_centroid_computes_no_more_distances_than_placement(spark):
    folder = tables_dir("sf0.001")
    roots = [_plan(report(spark, folder)).upper().count("SQRT")
             for report in (reports.distance_to_centroid, reports.nearest_area)]
    assert roots[0] <= roots[1]
