"""File edges, ring numbers, long clusters and the registered file jobs."""

import math
import os

import pytest
from pyspark.sql import functions as F
from citysafe.functions.rings import coordinates_to_numbers, ring_problem, ring_to_coordinates
from citysafe.operators import spatial
from citysafe.plans import reports
from citysafe.sources.tables import read_table
from tests.conftest import tables_dir


def _sorted(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_long_chain_of_dense_cells_is_one_cluster(spark):
    # A made-up line of 150 busy cells among many quiet ones.
    busy = [(40.0 + i * 0.005 + 0.001, -74.0) for i in range(150) for _ in range(20)]
    quiet = [(10.0 + i * 0.05, 5.0) for i in range(600)]
    points = spark.createDataFrame(busy + quiet, "Latitude double, Longitude double")
    rows = spatial.hotspot_clusters(points).collect()
    assert [(r.cells, r.complaints) for r in rows] == [(150, 3000)]


@pytest.mark.parametrize("token,value", [("NaN", None), ("Infinity", None), ("null", None), ("n/a", None), ("1\n", None),
                                         (".5", 0.5), ("1.", 1.0), ("+1", 1.0), ("007", 7.0), (" 2 ", 2.0)])
def test_all_ring_readers_share_one_number_rule(spark, token, value):
    row = spark.createDataFrame([(f"{token};3;4;5",)], "ring string").select(
        coordinates_to_numbers(ring_to_coordinates(F.col("ring"))).alias("numbers"),
        ring_problem(F.col("ring")).alias("problem")).first()
    assert row.numbers == (None if value is None else [[[[value, 3.0], [4.0, 5.0]]]])
    assert (row.problem is None) == (value is not None)


def test_approximate_counts_stay_within_five_percent(spark):
    folder = tables_dir("sf0.01")
    points = read_table(spark, folder, "complaints").where("Latitude is not null and Longitude is not null")
    exact = {r[0]: r[1] for r in points.groupBy("BORO_NM").agg(F.countDistinct("Latitude", "Longitude")).collect()}
    found = {r[0]: r[1] for r in reports.approx_distinct_points(spark, folder).collect()}
    assert all(abs(found[k] - n) <= max(2, 0.05 * n) for k, n in exact.items() if k in found)


def test_drivers_add_up_to_the_score(spark):
    folder = tables_dir("sf0.01")
    lost = reports.score_drivers(spark, folder).groupBy("ZIPCode").agg(F.sum("points").alias("lost"))
    rows = reports.area_scores(spark, folder).join(lost, "ZIPCode").where("lost is not null").collect()
    assert rows and all(math.isclose(100 - r.lost, r.Safety_Score, abs_tol=1e-6) for r in rows)


def test_tiles_equal_the_sum_of_their_four_parts(spark):
    tiles = reports.heatmap_tiles(spark, tables_dir("sf0.001"))
    assert sorted(r.zoom for r in tiles.select("zoom").distinct().collect()) == list(range(8, 19))
    upper = tiles.where("zoom < 18")
    parts = tiles.where("zoom > 8").groupBy((F.col("zoom") - 1).alias("zoom"), F.floor(F.col("x") / 2).cast("int").alias("x"),
                                            F.floor(F.col("y") / 2).cast("int").alias("y")).agg(
        F.sum("incidents").alias("incidents"), F.sum("severity").alias("severity"))
    assert _sorted(upper) == _sorted(parts)


def test_sql_text_finds_the_tables(spark):
    rows = reports.sql_over_views(spark, tables_dir("sf0.001")).collect()
    assert rows and all(r.incidents > 0 and r.quotient > 0 for r in rows)
    assert reports.sql_over_views(spark, tables_dir("sf0.001"), "SELECT count(*) AS n FROM taxonomy").first().n == 75
