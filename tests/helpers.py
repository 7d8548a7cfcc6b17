"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("complaints", "incident_history", "areas", "taxonomy", "shapes")


def norm_value(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x, places)) for k, x in v.items()))
    return v


def norm_rows(rows, places=6):
    out = [tuple(norm_value(v, places) for v in r) for r in rows]
    return sorted(out, key=repr)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    return rel.fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
