"""Audits on small rows, and quantile sketches against exact ranks."""

import bisect
import math

from citysafe.operators import audits
from citysafe.plans import reports
from tests.conftest import tables_dir

COMPLAINTS = ("CMPLNT_NUM long, CMPLNT_FR_DT timestamp, RPT_DT timestamp, KY_CD int, OFNS_DESC string, "
              "LAW_CAT_CD string, BORO_NM string, ADDR_PCT_CD int, Latitude double, Longitude double")


def test_conflicts_between_rows_of_one_number(spark):
    def row(number, code=None, precinct=None):
        return number, None, None, code, None, None, None, precinct, None, None

    rows = [row(1, 5), row(1, 5), row(2, 5), row(2, None, 5), row(3, 7), row(3, 8), row(3, 8), row(None, 1), row(None, 2)]
    found = audits.conflicting_complaint_ids(spark.createDataFrame(rows, COMPLAINTS)).collect()
    assert {(r["CMPLNT_NUM"], r["versions"], tuple(r["codes"])) for r in found} == {
        (2, 2, (5,)), (3, 2, (7, 8)), (None, 2, (1, 2))}


def test_approximate_breaks_are_within_one_percent_of_rank(spark):
    folder = tables_dir("sf0.01")
    scores = sorted(r[0] for r in reports.score_report(spark, folder).select("Safety_Score").collect() if r[0] is not None)
    breaks = reports.approx_quantile_breaks(spark, folder).orderBy("class").collect()
    assert [r["class"] for r in breaks] == list(range(10))
    for i, upper in enumerate((r["upper"] for r in breaks), 1):
        first, last = bisect.bisect_left(scores, upper) + 1, bisect.bisect_right(scores, upper)
        assert first <= last  # a value of the input
        assert first <= math.ceil((i / 10 + 0.01) * len(scores)) and last >= math.floor((i / 10 - 0.01) * len(scores))
