"""CSV and GeoJSON sources and sinks on files the tests write themselves."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from citysafe.operators import geometry
from citysafe.plans import jobs
from citysafe.sources import geojson
from tests import fixtures as fx


def _write(folder, name, text, newline=""):
    path = os.path.join(folder, name)
    with open(path, "w", newline=newline) as fh:
        fh.write(text)
    return path


@pytest.mark.parametrize("shards", [1, 3])
def test_geojson_round_trip(spark, scratch, shards):
    report = spark.createDataFrame(
        [(1, 50.0, "MultiPolygon", "[[[[1,2],[3.5,4]]]]"), (2, None, "Polygon", "[[[[a,b]]]]"),
         (3, 75.5, "MultiPolygon", None)],
        "ZIPCode int, Safety_Score double, type string, coordinates string")
    out = os.path.join(scratch, f"layer{shards}")
    geojson.write_geojson(geometry.geojson_features(report), out, shards)
    docs = glob.glob(os.path.join(out, "shard=*", "part-*"))
    assert len(docs) == shards
    features = []
    for d in docs:
        with open(d) as fh:
            doc = json.load(fh)
        assert doc["type"] == "FeatureCollection"
        features += doc["features"]
    assert sorted(f["properties"]["ZIPCode"] for f in features) == [1, 2, 3]
    by_zip = {f["properties"]["ZIPCode"]: f for f in features}
    assert by_zip[1]["geometry"]["coordinates"] == [[[[1, 2], [3.5, 4]]]]
    assert by_zip[2]["properties"]["Safety_Score"] is None and by_zip[2]["geometry"]["coordinates"] is None
    back = geojson.read_geojson(spark, out).collect()
    assert len(back) == 3


def test_geojson_empty_input_writes_empty_collection(spark, scratch):
    report = spark.createDataFrame([], "ZIPCode int, Safety_Score double, type string, coordinates string")
    out = os.path.join(scratch, "empty")
    geojson.write_geojson(geometry.geojson_features(report), out)
    docs = glob.glob(os.path.join(out, "shard=*", "part-*"))
    assert len(docs) == 1
    with open(docs[0]) as fh:
        assert json.load(fh) == {"type": "FeatureCollection", "features": []}
    assert geojson.read_geojson(spark, out).count() == 0


def test_prepare_rerun_replaces_output(spark, scratch):
    out = os.path.join(scratch, "incidents")
    areas, taxonomy, complaints = fx.areas_df(spark), fx.taxonomy_df(spark), fx.complaints_df(spark)
    jobs.prepare_job(complaints.where(F.col("CMPLNT_NUM") < 5), areas, taxonomy, out)
    jobs.prepare_job(complaints, areas, taxonomy, out)
    assert jobs.read_incidents(spark, out).count() == 14
