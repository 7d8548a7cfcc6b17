"""Reports over the project tables: ``fn(spark, tables_dir) -> DataFrame``.

Every report reads whole tables from ``tables_dir`` (``<name>.parquet``)
and composes operators; nothing is collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysafe.functions.rings import coordinates_to_numbers
from citysafe.functions.timeutil import utc_day
from citysafe.operators import (audits, boundaries, classify, geometry, locate, patrols, patterns, scoring, spatial,
                                summaries)
from citysafe.session import scratch_path
from citysafe.sources.tables import read_areas, read_table, register_views

log = logging.getLogger(__name__)


def _complaints(spark, d):
    return read_table(spark, d, "complaints")


def _history(spark, d):
    return read_table(spark, d, "incident_history")


def _taxonomy(spark, d):
    return read_table(spark, d, "taxonomy")


def _shapes(spark, d):
    return read_table(spark, d, "shapes")


def current_incidents(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Incidents prepared from the current complaints."""
    return locate.prepare_incidents(_complaints(spark, tables_dir), read_areas(spark, tables_dir),
                                    _taxonomy(spark, tables_dir), keep=keep)


# ---- preparation -----------------------------------------------------------

def filter_locatable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locate.filter_locatable(_complaints(spark, tables_dir))


def project_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locate.project_complaints(_complaints(spark, tables_dir))


def nearest_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locate.nearest_area(_complaints(spark, tables_dir), read_areas(spark, tables_dir))


def locate_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locate.locate_complaints(_complaints(spark, tables_dir), read_areas(spark, tables_dir))


def recode_offences(spark: SparkSession, tables_dir: str) -> DataFrame:
    located = locate.locate_complaints(_complaints(spark, tables_dir), read_areas(spark, tables_dir))
    return locate.recode_offences(located, _taxonomy(spark, tables_dir))


def project_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locate.project_incidents(recode_offences(spark, tables_dir))


def prepare_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_incidents(spark, tables_dir)


def quarantine_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locate.quarantine_complaints(_complaints(spark, tables_dir), _taxonomy(spark, tables_dir))


def borough_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.borough_keys(read_areas(spark, tables_dir))


def distance_to_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.distance_to_centroid(_complaints(spark, tables_dir), read_areas(spark, tables_dir))


def distance_tie_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.distance_tie_points(_complaints(spark, tables_dir), read_areas(spark, tables_dir))


def zip_zero_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.zip_zero_complaints(_complaints(spark, tables_dir), read_areas(spark, tables_dir))


# ---- scoring over the incident history -------------------------------------

def cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.cell_counts(_history(spark, tables_dir))


def category_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.category_bounds(scoring.cell_counts(_history(spark, tables_dir))).select(
        "crimeID", "min_X_n", "max_X_n")


def zero_range_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.zero_range_categories(scoring.cell_counts(_history(spark, tables_dir)))


def scaled_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.scaled_weights(_taxonomy(spark, tables_dir))


def normalized_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.normalized_cells(scoring.cell_counts(_history(spark, tables_dir)))


def score_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_terms(scoring.cell_counts(_history(spark, tables_dir)),
                               _taxonomy(spark, tables_dir))


def area_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.area_scores(_history(spark, tables_dir), _taxonomy(spark, tables_dir))


def area_scores_distinct_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.area_scores(_history(spark, tables_dir), _taxonomy(spark, tables_dir),
                               fanout=False)


def attach_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.attach_areas(area_scores(spark, tables_dir), read_areas(spark, tables_dir))


def sort_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.sort_terms(score_terms(spark, tables_dir))


def sort_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.rank_scores(area_scores(spark, tables_dir)).select(
        "position", "ZIPCode", "Safety_Score")


def safest_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored ZIP with its names, safest first, from current complaints."""
    scores = scoring.area_scores(current_incidents(spark, tables_dir), _taxonomy(spark, tables_dir))
    named = scoring.attach_areas(scores, read_areas(spark, tables_dir))
    return (scoring.rank_scores(named)
            .select("ZIPCode", "Safety_Score", "Neighborhood", "Borough", "position")
            .orderBy("position"))


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current score versus the score from the incident history, per known ZIP."""
    taxonomy = _taxonomy(spark, tables_dir)
    current = scoring.area_scores(current_incidents(spark, tables_dir), taxonomy) \
        .withColumnRenamed("Safety_Score", "current")
    past = scoring.area_scores(_history(spark, tables_dir), taxonomy) \
        .withColumnRenamed("Safety_Score", "past")
    zips = read_areas(spark, tables_dir).select("ZIPCode")
    both = current.join(past, "ZIPCode", "full_outer").join(zips, "ZIPCode", "left_semi")
    return both.select("ZIPCode", "current", "past", (F.col("current") - F.col("past")).alias("delta"))


def union_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores over the incident history together with current incidents."""
    history = _history(spark, tables_dir).select("crimeID", "Latitude", "Longitude", "ZIPCode")
    incidents = history.unionByName(current_incidents(spark, tables_dir))
    return scoring.area_scores(incidents, _taxonomy(spark, tables_dir))


def monthly_zip_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score computed separately within each report month."""
    incidents = current_incidents(spark, tables_dir, keep=("RPT_DT",)).withColumn(
        "month", F.trunc(utc_day(F.col("RPT_DT")), "month"))
    return scoring.area_scores(incidents, _taxonomy(spark, tables_dir), by=("month",)).select(
        "month", "ZIPCode", "Safety_Score")


# ---- summaries ----------------------------------------------------------------

def label_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.label_incidents(_history(spark, tables_dir), _taxonomy(spark, tables_dir))


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.star_join(_history(spark, tables_dir), _taxonomy(spark, tables_dir),
                               read_areas(spark, tables_dir))


def counts_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.counts_by_category(_history(spark, tables_dir), _taxonomy(spark, tables_dir))


def counts_by_category_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.counts_by_category(_history(spark, tables_dir), _taxonomy(spark, tables_dir),
                                        fanout=False)


def counts_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.counts_by_neighborhood(_history(spark, tables_dir), _taxonomy(spark, tables_dir),
                                            read_areas(spark, tables_dir))


def counts_by_neighborhood_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.counts_by_neighborhood(_history(spark, tables_dir), _taxonomy(spark, tables_dir),
                                            read_areas(spark, tables_dir), fanout=False)


def sort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.rank_counts(counts_by_category(spark, tables_dir), "Crime_Type").select(
        "position", "Crime_Type", "Crimes_Count")


def neighborhood_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.neighborhood_category_counts(_history(spark, tables_dir),
                                                  _taxonomy(spark, tables_dir),
                                                  read_areas(spark, tables_dir))


def top_categories_per_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.top_categories_per_zip(_history(spark, tables_dir), _taxonomy(spark, tables_dir),
                                            read_areas(spark, tables_dir))


# ---- geometry, report and map classes ---------------------------------------

def ring_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.ring_coordinates(_shapes(spark, tables_dir))


def project_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.project_polygons(_shapes(spark, tables_dir))


def attach_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.base_map(read_areas(spark, tables_dir), _shapes(spark, tables_dir))


def malformed_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.malformed_rings(_shapes(spark, tables_dir))


def report_rows(incidents: DataFrame, taxonomy: DataFrame, areas: DataFrame,
                shapes: DataFrame, fanout: bool = True) -> DataFrame:
    """Scored ZIPs with area attributes and every boundary ring of the ZIP."""
    scores = scoring.area_scores(incidents, taxonomy, fanout)
    named = scoring.attach_areas(scores, areas)
    with_rings = geometry.attach_polygons(named, geometry.project_polygons(shapes))
    return with_rings.select("ZIPCode", "Safety_Score", "Latitude", "Longitude",
                             "Neighborhood", "Borough", "type", "coordinates")


def score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_rows(_history(spark, tables_dir), _taxonomy(spark, tables_dir),
                       read_areas(spark, tables_dir), _shapes(spark, tables_dir))


def geojson_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.geojson_features(score_report(spark, tables_dir))


def quantile_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.quantile_breaks(score_report(spark, tables_dir))


def quantile_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.quantile_classes(score_report(spark, tables_dir)).select(
        "ZIPCode", "Safety_Score", "class")


def class_legend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.class_legend(score_report(spark, tables_dir))


def approx_quantile_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.approx_quantile_breaks(score_report(spark, tables_dir))


def map_layer_rows(report: DataFrame, k: int = 10) -> DataFrame:
    """Map features of a report, flattened, with their quantile class."""
    features = report.select(
        "ZIPCode", "Safety_Score", F.col("type").alias("geometry_type"),
        coordinates_to_numbers(F.col("coordinates")).alias("coordinates"))
    return classify.quantile_classes(features, "Safety_Score", k)


def map_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return map_layer_rows(score_report(spark, tables_dir))


def area_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.area_coverage(read_areas(spark, tables_dir), _shapes(spark, tables_dir),
                                _history(spark, tables_dir), _taxonomy(spark, tables_dir))


# ---- audits -------------------------------------------------------------------

def duplicate_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_complaints(_complaints(spark, tables_dir))


def conflicting_complaint_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.conflicting_complaint_ids(_complaints(spark, tables_dir))


def top_repeated_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.top_repeated_points(_complaints(spark, tables_dir))


def unknown_offence_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unknown_offence_codes(_complaints(spark, tables_dir), _taxonomy(spark, tables_dir))


def history_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.history_anomalies(_history(spark, tables_dir), _taxonomy(spark, tables_dir),
                                    read_areas(spark, tables_dir))


def borough_spelling_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.borough_spelling_audit(_complaints(spark, tables_dir), read_areas(spark, tables_dir))


def taxonomy_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.taxonomy_fanout_audit(_taxonomy(spark, tables_dir))


def approx_distinct_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.approx_distinct_points(_complaints(spark, tables_dir))


# ---- spatial analysis -----------------------------------------------------------

def approx_nearest_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.approx_nearest_area(_complaints(spark, tables_dir), read_areas(spark, tables_dir))


def centroid_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.centroid_refit(_complaints(spark, tables_dir), read_areas(spark, tables_dir))


def hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.hotspot_clusters(_complaints(spark, tables_dir))


def _zip_training(spark: SparkSession, tables_dir: str):
    """Labelled history points (known ZIP, both coordinates), split 80/20 by point, so copies stay together."""
    zips = read_areas(spark, tables_dir).select("ZIPCode")
    labelled = (_history(spark, tables_dir)
                .where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
                .join(zips, "ZIPCode", "left_semi")
                .select("Latitude", "Longitude", "ZIPCode"))
    fifth = F.pmod(F.xxhash64("Latitude", "Longitude"), F.lit(5))
    train, held = (labelled.where(fifth != 0), labelled.where(fifth == 0))
    return train, held


def learn_zip_from_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a ZIP for complaints whose borough text matches no centroid borough.

    The model's held-out accuracy and that of the nearest centroid are logged.
    """
    measured = learn_zip_accuracy(spark, tables_dir).first()
    log.info("ZIP model over %d held-out points: accuracy %s, nearest centroid %s", *measured)
    train, _ = _zip_training(spark, tables_dir)
    model = spatial.learn_zip_model(train)
    keys = read_areas(spark, tables_dir).select("BoroughKey").distinct()
    c = _complaints(spark, tables_dir).where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    unmatched = c.join(keys, c["BORO_NM"] == keys["BoroughKey"], "left_anti")
    return spatial.predict_zip(unmatched.select("CMPLNT_NUM", "Latitude", "Longitude"), model)


def learn_zip_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the learned ZIP model and of the nearest-centroid baseline."""
    train, held = _zip_training(spark, tables_dir)
    model = spatial.learn_zip_model(train)
    predicted = spatial.predict_zip(held, model)
    areas = read_areas(spark, tables_dir).select("ord", "ZIPCode", "Latitude", "Longitude")
    scored = spatial.nearest_of_all(predicted, areas, "baselineZIP")
    return scored.agg(
        F.count(F.lit(1)).alias("heldOut"),
        F.avg((F.col("predictedZIP") == F.col("ZIPCode")).cast("double")).alias("accuracy"),
        F.avg((F.col("baselineZIP") == F.col("ZIPCode")).cast("double")).alias("baselineAccuracy"))


def zip_score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ZIP's score per report quarter and its change from the previous scored quarter.

    Scores are computed within each quarter separately (bounds per quarter);
    ``change`` is NULL for a ZIP's first scored quarter or when either score
    is NULL. The window runs per ZIP over its few quarters.
    """
    incidents = current_incidents(spark, tables_dir, keep=("RPT_DT",)).withColumn(
        "quarter", F.trunc(utc_day(F.col("RPT_DT")), "quarter"))
    scores = scoring.area_scores(incidents, _taxonomy(spark, tables_dir), by=("quarter",))
    previous = F.lag("Safety_Score").over(Window.partitionBy("ZIPCode").orderBy("quarter"))
    return scores.select("quarter", "ZIPCode", "Safety_Score",
                         (F.col("Safety_Score") - previous).alias("change"))


#: How much more often a category occurs in a neighborhood than in all of them.
OVER_REPRESENTED_SQL = """
WITH pairs AS (
  SELECT a.Neighborhood, h.crimeID, count(*) AS incidents
  FROM incident_history h JOIN areas a USING (ZIPCode)
  WHERE h.crimeID IN (SELECT newID FROM taxonomy)
  GROUP BY a.Neighborhood, h.crimeID)
SELECT Neighborhood, crimeID, incidents,
       (incidents / sum(incidents) OVER (PARTITION BY Neighborhood))
       / (sum(incidents) OVER (PARTITION BY crimeID) / sum(incidents) OVER ()) AS quotient
FROM pairs
"""


def sql_over_views(spark: SparkSession, tables_dir: str, query: str = OVER_REPRESENTED_SQL) -> DataFrame:
    """The answer to any SQL text over the tables by name; by default, over-represented categories."""
    register_views(spark, tables_dir)
    return spark.sql(query)


def score_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many points each category takes off each ZIP's score; NULL where its count is the same in every ZIP."""
    areas = read_areas(spark, tables_dir).select("ZIPCode")
    weights = _taxonomy(spark, tables_dir).groupBy(F.col("newID").alias("crimeID")).agg(
        F.count("*").alias("m"), F.sum("Weight").alias("w"))
    by_category, by_zip = Window.partitionBy("crimeID"), Window.partitionBy("ZIPCode")
    least, most = F.min("X_n_i").over(by_category), F.max("X_n_i").over(by_category)
    cells = scoring.cell_counts(_history(spark, tables_dir)).withColumn(
        "place", F.when(most > least, (F.col("X_n_i") - least) / (most - least)))
    terms = cells.join(weights, "crimeID").withColumn("terms", F.sum("m").over(by_zip))
    return terms.join(areas, "ZIPCode").select(
        "ZIPCode", "crimeID", F.col("X_n_i").cast("long").alias("incidents"),
        (F.lit(100.0) * F.col("w") / 10 * F.col("place") / F.col("terms")).alias("points"))


def heatmap_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and their severity per web map tile, from zoom level 8 to 18."""
    return spatial.heatmap_tiles(_complaints(spark, tables_dir), _taxonomy(spark, tables_dir))


def report_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting delay per borough text and category label, to flag late reporting."""
    return audits.report_lag_profile(_complaints(spark, tables_dir), _taxonomy(spark, tables_dir))


def precinct_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The safety score computed per precinct instead of per ZIP.

    Incidents are prepared from current complaints as for ZIP scores and
    carry their complaint's precinct; counts, bounds and terms are taken per
    (category, precinct). Complaints without a precinct form the NULL group.
    """
    incidents = current_incidents(spark, tables_dir, keep=("ADDR_PCT_CD",))
    return scoring.area_scores(incidents, _taxonomy(spark, tables_dir), area="ADDR_PCT_CD")


def boundary_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every placed complaint's ZIP beside the ZIPs whose boundaries really enclose its point."""
    return boundaries.boundary_placement(_complaints(spark, tables_dir), read_areas(spark, tables_dir),
                                         _shapes(spark, tables_dir))


def near_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the share of incidents that follow another one close by within two weeks."""
    return patterns.near_repeats(_complaints(spark, tables_dir), _taxonomy(spark, tables_dir))


def surge_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a ZIP has far more incidents than in its preceding twelve weeks."""
    return patterns.surge_alerts(current_incidents(spark, tables_dir, keep=("RPT_DT",)), read_areas(spark, tables_dir))


def forecast_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of each ZIP's incidents for the latest month and the next; the errors of both ways are logged."""
    path = scratch_path(spark, "forecast")
    patterns.forecast_incidents(current_incidents(spark, tables_dir, keep=("RPT_DT",)),
                                read_areas(spark, tables_dir)).write.parquet(path)
    forecast = spark.read.parquet(path)
    for row in patterns.forecast_errors(forecast).collect():  # one row
        log.info("forecast for %s: error %s, repeating the month before %s", *row)
    return forecast.drop("repeated")


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the forecast for the latest month beside that of repeating the month before."""
    incidents = current_incidents(spark, tables_dir, keep=("RPT_DT",))
    return patterns.forecast_errors(patterns.forecast_incidents(incidents, read_areas(spark, tables_dir)))


def recover_zip_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints at ZIP 0 only because of how their borough is spelt, with the ZIP they should get."""
    return locate.recover_zip_zero(_complaints(spark, tables_dir), read_areas(spark, tables_dir))


def nowcast_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of each category and month so far, and how many to expect once late reports are in."""
    return patterns.nowcast_incidents(_complaints(spark, tables_dir), _taxonomy(spark, tables_dir))


def rank_robustness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each ZIP's safety rank hangs on the severity weight of a single category."""
    return scoring.rank_robustness(_history(spark, tables_dir), _taxonomy(spark, tables_dir), read_areas(spark, tables_dir))


def patrol_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty patrol posts, each covering the most severe incidents not yet close to one."""
    return patrols.patrol_posts(_complaints(spark, tables_dir), _taxonomy(spark, tables_dir))


def release_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents as open data, each at the centre of a grid cell that stands for at least ten places."""
    return patrols.release_incidents(_complaints(spark, tables_dir), _taxonomy(spark, tables_dir))
