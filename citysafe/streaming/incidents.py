"""Complaints arriving as a stream of files.

* ``start_incident_sink``: prepares incidents continuously and appends them
  to a Parquet folder. The file sink and the checkpoint together give
  exactly-once output: a stop and restart neither loses nor repeats rows.
* ``start_cell_counts``, ``start_category_counts``,
  ``start_daily_borough_counts``: running counts kept in the checkpointed
  state store; after every micro-batch the complete (small) result table
  replaces the previous one, so a replayed batch rewrites the same table.
* ``start_zip_scores``: scores need every category's least and greatest
  count over all ZIPs, which are not incremental, so the stream keeps the
  category-by-ZIP counts as state and recomputes the (small) score table
  from them after every micro-batch.

No watermark is set: every row counts however late it arrives. The state
is bounded by the result keys (categories x ZIPs, or days x borough
texts), not by the number of complaints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citysafe import schemas
from citysafe.functions.timeutil import utc_day
from citysafe.operators import locate, scoring

PARQUET_OVERWRITE = "overwrite"


def complaint_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Complaint Parquet files arriving in ``folder``, read with the declared schema."""
    reader = spark.readStream.schema(schemas.COMPLAINTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_incident_sink(complaints: DataFrame, areas: DataFrame, taxonomy: DataFrame,
                        sink_path: str, checkpoint_path: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append prepared incidents to a Parquet folder, checkpointing progress."""
    incidents = locate.prepare_incidents(complaints, areas, taxonomy)
    writer = (incidents.writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now).start()


def _replace_table(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode(PARQUET_OVERWRITE).parquet(path)
    return write


def _start_complete(counts: DataFrame, table_path: str, checkpoint_path: str,
                    available_now: bool, transform=None) -> StreamingQuery:
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(_replace_table(table_path, transform)))
    return _trigger(writer, available_now).start()


def start_cell_counts(complaints: DataFrame, areas: DataFrame, taxonomy: DataFrame,
                      table_path: str, checkpoint_path: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep incident counts per (category, ZIP) up to date in ``table_path``."""
    cells = scoring.cell_counts(locate.prepare_incidents(complaints, areas, taxonomy))
    return _start_complete(cells, table_path, checkpoint_path, available_now)


def start_zip_scores(complaints: DataFrame, areas: DataFrame, taxonomy: DataFrame,
                     table_path: str, checkpoint_path: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep ZIP scores in ``table_path`` equal to the batch score of all rows so far."""
    cells = scoring.cell_counts(locate.prepare_incidents(complaints, areas, taxonomy))
    return _start_complete(cells, table_path, checkpoint_path, available_now,
                           transform=lambda batch: scoring.scores_from_cells(batch, taxonomy))


def start_category_counts(complaints: DataFrame, areas: DataFrame, taxonomy: DataFrame,
                          table_path: str, checkpoint_path: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running counts per category label, once per taxonomy row of the category."""
    incidents = locate.prepare_incidents(complaints, areas, taxonomy)
    labels = taxonomy.select("newID", "newType")
    pairs = incidents.join(labels, incidents["crimeID"] == labels["newID"], "inner")
    counts = pairs.groupBy(F.col("newType").alias("Crime_Type")).agg(
        F.count(F.lit(1)).alias("Crimes_Count"))
    return _start_complete(counts, table_path, checkpoint_path, available_now)


def start_daily_borough_counts(complaints: DataFrame, table_path: str, checkpoint_path: str,
                               available_now: bool = True) -> StreamingQuery:
    """Complaints per (report day in UTC, borough text), late rows included."""
    counts = (complaints.groupBy(utc_day(F.col("RPT_DT")).alias("day"), "BORO_NM")
              .agg(F.count(F.lit(1)).alias("complaints")))
    return _start_complete(counts, table_path, checkpoint_path, available_now)
