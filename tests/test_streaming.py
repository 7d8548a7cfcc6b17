"""Streams fed in two waves with a restart equal the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from citysafe.operators import locate, scoring
from citysafe.streaming import incidents as streams
from tests import fixtures as fx


def _two_waves(spark, scratch, start):
    complaints = fx.complaints_df(spark)
    source, checkpoint = os.path.join(scratch, "src"), os.path.join(scratch, "ckpt")
    complaints.where(F.col("CMPLNT_NUM") <= 7).write.parquet(source)
    start(streams.complaint_stream(spark, source, 1), checkpoint).awaitTermination()
    complaints.where(F.col("CMPLNT_NUM") > 7).write.mode("append").parquet(source)
    start(streams.complaint_stream(spark, source, 1), checkpoint).awaitTermination()
    # A third start with nothing new must not change anything.
    start(streams.complaint_stream(spark, source, 1), checkpoint).awaitTermination()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incident_sink_exactly_once(spark, scratch):
    areas, taxonomy = fx.areas_df(spark), fx.taxonomy_df(spark)
    sink = os.path.join(scratch, "sink")
    _two_waves(spark, scratch, lambda s, c: streams.start_incident_sink(s, areas, taxonomy, sink, c))
    batch = locate.prepare_incidents(fx.complaints_df(spark), areas, taxonomy)
    assert _rows(spark.read.parquet(sink)) == _rows(batch)


def test_streamed_scores_equal_batch(spark, scratch):
    areas, taxonomy = fx.areas_df(spark), fx.taxonomy_df(spark)
    table = os.path.join(scratch, "scores")
    _two_waves(spark, scratch, lambda s, c: streams.start_zip_scores(s, areas, taxonomy, table, c))
    batch = scoring.area_scores(locate.prepare_incidents(fx.complaints_df(spark), areas, taxonomy), taxonomy)
    got = {r[0]: r[1] for r in spark.read.parquet(table).collect()}
    want = {r[0]: r[1] for r in batch.collect()}
    assert got.keys() == want.keys()
    for z in want:
        assert (got[z] is None and want[z] is None) or got[z] == pytest.approx(want[z])


def test_streamed_daily_counts(spark, scratch):
    table = os.path.join(scratch, "daily")
    _two_waves(spark, scratch, lambda s, c: streams.start_daily_borough_counts(s, table, c))
    got = {(str(r["day"]), r["BORO_NM"]): r["complaints"] for r in spark.read.parquet(table).collect()}
    assert got == {("2024-01-01", "NORTH"): 12, ("2024-01-01", "SOUTH SIDE"): 4,
                   ("2024-01-01", "North"): 1, ("2024-01-01", None): 1}
