"""Jobs that write the workflow's files.

* ``prepare_job``: complaints to an incidents CSV folder (and optionally a
  quarantine folder for the dropped rows). Map-only: no shuffle of
  complaints at all.
* ``score_report_job``: incidents to the score report and the two count
  summaries, each one CSV file. The category-by-ZIP cells are counted once
  and checkpointed to the shared checkpoint folder, so the three outputs
  reuse them and a lost executor never forces a rescan of the incidents.
* ``full_scoring_run``: both, the second reading the first one's output.
* ``map_layer_job``: report rows to a GeoJSON layer.

Every write replaces earlier output (overwrite), so a rerun after a
stopped run leaves exactly one complete result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysafe import schemas
from citysafe.operators import geometry, locate, scoring, summaries
from citysafe.session import checkpoint_root
from citysafe.sources.csv_io import csv_reader, write_csv, write_single_csv
from citysafe.sources.geojson import write_geojson
from citysafe.sources.published import publish


@dataclass(frozen=True)
class ReportPaths:
    report: str
    by_category: str
    by_neighborhood: str

    @classmethod
    def under(cls, folder: str) -> "ReportPaths":
        folder = folder.rstrip("/")
        return cls(f"{folder}/report", f"{folder}/by_category", f"{folder}/by_neighborhood")


def prepare_job(complaints: DataFrame, areas: DataFrame, taxonomy: DataFrame,
                incidents_path: str, quarantine_path: str | None = None) -> None:
    """Write prepared incidents (and the quarantined complaints) as CSV folders."""
    incidents = locate.prepare_incidents(complaints, areas, taxonomy)
    write_csv(incidents, incidents_path)
    if quarantine_path:
        write_csv(locate.quarantine_complaints(complaints, taxonomy), quarantine_path)


def read_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Incidents written by ``prepare_job``, with the declared incident schema."""
    return csv_reader(spark).schema(schemas.INCIDENTS).csv(path)


def report_from_cells(cells: DataFrame, taxonomy: DataFrame, areas: DataFrame,
                      shapes: DataFrame, fanout: bool = True) -> DataFrame:
    scores = scoring.scores_from_cells(cells, taxonomy, fanout)
    named = scoring.attach_areas(scores, areas)
    return (geometry.attach_polygons(named, geometry.project_polygons(shapes))
            .select("ZIPCode", "Safety_Score", "Latitude", "Longitude", "Neighborhood",
                    "Borough", "type", "coordinates"))


def score_report_job(incidents: DataFrame, taxonomy: DataFrame, areas: DataFrame,
                     shapes: DataFrame, paths: ReportPaths, fanout: bool = True) -> None:
    """Write the report (safest first) and both count summaries (ascending)."""
    checkpoint_root(incidents.sparkSession)
    cells = scoring.cell_counts(incidents).checkpoint(eager=True)
    report = report_from_cells(cells, taxonomy, areas, shapes, fanout)
    write_single_csv(report, paths.report,
                     [F.col("Safety_Score").desc_nulls_last(), "ZIPCode", "coordinates"])
    by_cat = summaries.counts_by_category(incidents, taxonomy, fanout, cells=cells)
    write_single_csv(by_cat, paths.by_category, ["Crimes_Count", "Crime_Type"])
    by_nb = summaries.counts_by_neighborhood(incidents, taxonomy, areas, fanout, cells=cells)
    write_single_csv(by_nb, paths.by_neighborhood, ["Crimes_Count", "Neighborhood"])


def full_scoring_run(complaints: DataFrame, areas: DataFrame, taxonomy: DataFrame,
                     shapes: DataFrame, out_dir: str) -> ReportPaths:
    """Prepare incidents, then score and summarise them from the written folder."""
    spark = complaints.sparkSession
    out_dir = out_dir.rstrip("/")
    prepare_job(complaints, areas, taxonomy, f"{out_dir}/incidents")
    incidents = read_incidents(spark, f"{out_dir}/incidents")
    paths = ReportPaths.under(out_dir)
    score_report_job(incidents, taxonomy, areas, shapes, paths)
    return paths


def map_layer_job(report: DataFrame, path: str, shards: int = 1) -> None:
    """Write report rows as a GeoJSON layer (properties ZIPCode and Safety_Score)."""
    write_geojson(geometry.geojson_features(report), path, shards)


def publish_boundaries(shapes: DataFrame, root: str) -> None:
    """Replace the polygons published under ``root``, or fail and leave them if any ring is malformed."""
    polygons = geometry.project_polygons(shapes)
    bad = polygons.where("coordinates is null").select("ZIPCode").distinct().orderBy("ZIPCode").limit(20).collect()
    if bad:
        codes = ", ".join("without postal code" if row.ZIPCode is None else str(row.ZIPCode) for row in bad)
        raise ValueError(f"malformed boundary rings, nothing published: {codes}")
    publish(polygons, root)
