"""A stored table with one current incident per complaint number.

Deliveries bring new complaints, revisions and repeats in any order. The table
keeps the greatest version of each number, also one that is no incident, so
that an older version which arrives late doesn't bring the incident back. The
result depends on the rows delivered alone, so a delivery that failed partway
is simply applied again.

A few revisions in a delivery may concern numbers of any age. So a delivery is
added beside what is stored, and readers take the greatest version: its cost
depends on its own size, not on the table's. ``compact`` writes the table anew
without the versions that were replaced. Rows lie in parts by complaint number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysafe.operators.locate import place_complaints

NUMBERS_PER_PART = 1_000_000
#: What orders the versions of a number, greatest last; nulls come first.
VERSION = ("RPT_DT", "KY_CD", "BORO_NM", "Latitude", "Longitude")
_SCHEMA = ("CMPLNT_NUM long, RPT_DT timestamp, KY_CD int, BORO_NM string, Latitude double, Longitude double, "
           "crimeID int, ZIPCode int, part long")


def _newest(rows: DataFrame) -> DataFrame:
    columns = [*VERSION, "crimeID", "ZIPCode"]
    newest = rows.groupBy("part", "CMPLNT_NUM").agg(F.max(F.struct(*columns)).alias("v"))
    return newest.select("CMPLNT_NUM", *[f"v.{c}" for c in columns], "part")


def apply_delivery(delivery: DataFrame, areas: DataFrame, taxonomy: DataFrame, path: str,
                   numbers_per_part: int = NUMBERS_PER_PART, strategy: str = "per_row") -> None:
    """Bring the table under ``path`` up to date with a delivery of complaint rows.

    ``strategy`` is how complaints are placed; an index of the centroids pays
    off from some hundred thousand rows per delivery.
    """
    codes = taxonomy.select(F.col("crimeID").alias("KY_CD"), F.col("newID").alias("crimeID"))
    part = F.expr(f"CMPLNT_NUM div {numbers_per_part:d}")
    newest = _newest(delivery.select("CMPLNT_NUM", *VERSION, part.alias("part"), F.lit(None).cast("int").alias("crimeID"),
                                     F.lit(None).cast("int").alias("ZIPCode"))).drop("crimeID", "ZIPCode")
    found = place_complaints(newest.join(codes, "KY_CD", "left"), areas, strategy)
    complete = F.col("BORO_NM").isNotNull() & F.col("Latitude").isNotNull()
    arrived = found.withColumn("crimeID", F.when(complete, F.col("crimeID"))).select(
        "CMPLNT_NUM", *VERSION, "crimeID", "ZIPCode", "part")
    _store(arrived, path)


def _store(rows: DataFrame, path: str) -> None:
    rows.repartition("part").write.mode("append").partitionBy("part").parquet(path)


def compact(spark: SparkSession, path: str, target: str) -> None:
    """Write the table under ``path`` to the new folder ``target``, with one version of each number."""
    _store(_newest(spark.read.schema(_SCHEMA).parquet(path)), target)


def read_incidents(spark: SparkSession, path: str) -> DataFrame:
    """The current incident of every complaint number that has one."""
    table = _newest(spark.read.schema(_SCHEMA).parquet(path))
    return table.where("crimeID is not null").select("CMPLNT_NUM", "RPT_DT", "crimeID", "Latitude", "Longitude", "ZIPCode")
