"""Near repeats, surges, forecasts, maintained incidents and inferred CSV types on rows made up for the test."""

import datetime as dt
import glob
import random
import re

import pytest
from pyspark.sql import functions as F

from citysafe.operators import patterns
from citysafe.plans import reports
from citysafe.sources import incident_table
from tests.conftest import tables_dir
from tests.fixtures import areas_df, taxonomy_df

START = dt.datetime(2024, 1, 1)


def test_near_repeats_around_a_busy_address(spark):
    rng, rows = random.Random(6), []
    for i in range(1500):
        busy = i % 3 == 0
        y, x = (5.0, 7.0) if busy else (5 + rng.randint(-40, 40) / 10_000, 7 + rng.randint(-40, 40) / 10_000)
        at = START + dt.timedelta(hours=rng.choice([0, 7, 336]) + 24 * rng.randint(0, 200) * (i % 4))
        rows.append((rng.randint(0, 700), at, rng.choice([1, 2, 3, 5, 99]), "NORTH", y, x))
    rows += rows[:200]
    codes = {1: 10, 2: 10, 3: 20, 5: 40}
    valid = [(codes[r[2]], r[0], r[1], r[4], r[5]) for r in rows if r[2] in codes]
    want = {}
    for c, num, at, y, x in valid:
        near = any(c == d and num != other and dt.timedelta(0) < at - u <= dt.timedelta(days=14)
                   and ((y - v) * (y - v) + (x - w) * (x - w)) ** 0.5 <= 0.002 for d, other, u, v, w in valid)
        n, k = want.get(c, (0, 0))
        want[c] = (n + 1, k + near)
    df = spark.createDataFrame(rows, "CMPLNT_NUM long, CMPLNT_FR_DT timestamp, KY_CD int, BORO_NM string, Latitude double, Longitude double")
    got = {r.crimeID: (r.incidents, r.near_repeats) for r in patterns.near_repeats(df, taxonomy_df(spark)).collect()}
    assert got == want and all(0 < k < n for n, k in want.values())
    doubled = patterns.near_repeats(df.unionAll(df), taxonomy_df(spark)).collect()
    assert {r.crimeID: r.share for r in doubled} == {c: k / n for c, (n, k) in want.items()}


def test_near_repeats_exchange_incidents_once(spark, capsys):
    schema = "CMPLNT_NUM long, CMPLNT_FR_DT timestamp, KY_CD int, BORO_NM string, Latitude double, Longitude double"
    df = spark.createDataFrame([(i, START, 1, "NORTH", 5.0, 7.0) for i in range(9)], schema)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows which exchanges are shared
    try:
        patterns.near_repeats(df, taxonomy_df(spark)).explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = [line for line in capsys.readouterr().out.splitlines() if "ReusedExchange" not in line]
    keys = [found[1].split(",")[:-1] for line in lines if (found := re.search(r"Exchange hashpartitioning\((.*?)\)", line))]
    # Exchanges by one key are those of counts per category and of offence codes.
    assert sum(len(k) > 1 for k in keys) == 1


def weekly(spark, counts):
    rows = [(10001, START + dt.timedelta(days=7 * week, hours=i % 100)) for week, n in enumerate(counts) for i in range(n)]
    return spark.createDataFrame(rows, "ZIPCode int, RPT_DT timestamp")


@pytest.mark.parametrize("last,alerts", [(6, 0), (7, 1)])
def test_a_week_at_the_limit_is_no_surge(spark, last, alerts):
    # Twelve weeks of 2 and 4: mean 3, deviation 1, so the limit is exactly 6.
    found = patterns.surge_alerts(weekly(spark, [2, 4] * 6 + [last]), areas_df(spark)).collect()
    assert [(r.ZIPCode, r.week, r.incidents, r.expected, r.upper) for r in found] == [
        (10001, dt.date(2024, 3, 25), 7, 3.0, 6.0)] * alerts


def test_surges_need_a_full_baseline(spark):
    assert patterns.surge_alerts(weekly(spark, [1] * 11 + [90]), areas_df(spark)).count() == 0
    assert patterns.surge_alerts(weekly(spark, []), areas_df(spark)).count() == 0


def test_forecast_beats_repeating_the_month_before(spark):
    folder = tables_dir("sf0.01")
    measured = reports.forecast_accuracy(spark, folder).collect()
    assert len(measured) == 1 and measured[0].error <= 0.9 * measured[0].repeated_error
    rows = reports.forecast_incidents(spark, folder).collect()
    assert len(rows) == 2 * 168 and all(r.predicted >= 0 for r in rows)
    assert sum(r.actual is None for r in rows) == 168


def test_forecast_does_not_look_ahead(spark):
    incidents, areas = weekly(spark, [5, 9, 4, 7] * 20), areas_df(spark)
    last = incidents.agg(F.date_trunc("month", F.max("RPT_DT"))).first()[0]
    more = incidents.unionAll(incidents.where(F.col("RPT_DT") >= F.lit(last)))
    first, second = ({r.ZIPCode: r.predicted for r in patterns.forecast_incidents(x, areas).where("actual is not null").collect()}
                     for x in (incidents, more))
    assert first == second and first[10001] > 0 and first[20001] == 0


def test_deliveries_in_any_order_give_one_current_incident(spark, scratch):
    rng, rows = random.Random(8), []
    for _ in range(400):
        rows.append((rng.randint(0, 90), START + dt.timedelta(days=rng.randint(0, 5)), rng.choice([1, 3, 99, None]),
                     rng.choice(["NORTH", "SOUTH SIDE", "North", None]), rng.choice([0.0, 3.5, None]), rng.choice([0.5, 2.0, None])))
    schema = "CMPLNT_NUM long, RPT_DT timestamp, KY_CD int, BORO_NM string, Latitude double, Longitude double"
    newest = {}
    for row in rows:
        key = [(v is not None, v) if v is not None else (False,) for v in row[1:]]
        if row[0] not in newest or key > newest[row[0]][0]:
            newest[row[0]] = (key, row)
    codes = {1: 10, 3: 20}
    want = {n: (r[1], codes[r[2]], r[4], r[5]) for n, (_, r) in newest.items() if r[2] in codes and r[3] and r[4] is not None}
    for attempt in range(2):
        rng.shuffle(rows)
        table = f"{scratch}/incidents-{attempt}"
        for part in (rows[:150], rows[150:151], rows[100:], rows[:150]):
            incident_table.apply_delivery(spark.createDataFrame(part, schema), areas_df(spark), taxonomy_df(spark), table, 25)
        found = incident_table.read_incidents(spark, table).collect()
        assert {r.CMPLNT_NUM: (r.RPT_DT, r.crimeID, r.Latitude, r.Longitude) for r in found} == want and len(found) == len(want)
        assert all((r.ZIPCode == 0) == (r.Longitude is None or newest[r.CMPLNT_NUM][1][3] == "North") for r in found)


def test_a_delivery_leaves_what_is_stored_alone(spark, scratch):
    schema = "CMPLNT_NUM long, RPT_DT timestamp, KY_CD int, BORO_NM string, Latitude double, Longitude double"
    rows = [(i, START, 1, "NORTH", 0.0, 0.5) for i in range(40)]
    revised = [(7, START + dt.timedelta(days=1), 3, "NORTH", 0.0, 0.5), (8, START + dt.timedelta(days=1), 99, "NORTH", 0.0, 0.5)]
    table, smaller = f"{scratch}/incidents", f"{scratch}/compact"
    stored = set()
    for part in (rows, revised, rows):
        incident_table.apply_delivery(spark.createDataFrame(part, schema), areas_df(spark), taxonomy_df(spark), table, 10)
        files = set(glob.glob(f"{table}/part=*/*.parquet"))
        assert stored < files
        stored = files
    incident_table.compact(spark, table, smaller)
    assert spark.read.parquet(table).count() == 82 and spark.read.parquet(smaller).count() == 40
    for path in (table, smaller):
        found = {r.CMPLNT_NUM: r.crimeID for r in incident_table.read_incidents(spark, path).collect()}
        assert found == {i: 20 if i == 7 else 10 for i in range(40) if i != 8}


VALUES = {"a": ["1", "-07", "+2147483647"], "b": ["1", "2147483648", ""], "c": ["1", "9223372036854775808", "2e-3"],
          "d": ["2024-02-29T10:00:00Z", "2024-02-28T10:00:00.5Z", ""], "e": ["2024-02-30T10:00:00Z", "2024-02-28T10:00:00Z", ""],
          "f": ["1", " 2", "3"], "g": ["", "", ""], "h": ["(null)", "1", "2"], "i": [".5", "1.", "NaN"], "j": ["a,\"b\"", " x ", ""]}
TYPES = {"a": "int", "b": "bigint", "c": "double", "d": "timestamp", "e": "string", "f": "string", "g": "string", "h": "string",
         "i": "string", "j": "string"}
