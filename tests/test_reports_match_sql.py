"""Every report that has a SQL statement of its result returns the same rows as the SQL."""

import pytest

from citysafe.plans import reports
from citysafe.plans.oracle import all_report_sql
from tests.conftest import tables_dir
from tests.helpers import duck_rows, norm_rows, spark_rows

SQL = all_report_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, name, scale):
    folder = tables_dir(scale)
    got = norm_rows(spark_rows(getattr(reports, name)(spark, folder)))
    want = norm_rows(duck_rows(folder, SQL[name]))
    assert len(got) == len(want)
    assert got == want
