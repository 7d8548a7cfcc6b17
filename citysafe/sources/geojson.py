"""GeoJSON FeatureCollection sink and source.

The sink writes one FeatureCollection document per shard without ever
holding a shard in memory: every Feature becomes one text line, and a
header line and a footer line per shard close the document. Rows are
routed so that each shard is written by one task into its own folder
(``shard=<n>``), sorted so the header comes first and the footer last.
The first Feature of a shard carries no leading comma, so the text is
valid JSON. A shard with no Features still gets an empty collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysafe import schemas

HEADER = '{"type":"FeatureCollection","features":['
FOOTER = "]}"


def write_geojson(features: DataFrame, path: str, shards: int = 1,
                  order_by: tuple[str, ...] = ("properties.ZIPCode",)) -> None:
    """Write Feature rows (``type``, ``geometry``, ``properties``) as GeoJSON.

    NULL members are written as JSON null. ``shards`` documents are written
    (one by default); a Feature's shard follows a hash of its content.
    """
    content = F.to_json(F.struct("type", "geometry", "properties"), {"ignoreNullFields": "false"})
    shard = F.lit(0) if shards == 1 else F.pmod(F.xxhash64(content), F.lit(shards)).cast("int")
    _write_documents(features.withColumn("shard", shard), path, "shard", range(shards), order_by)


def write_geojson_layers(features: DataFrame, path: str, layer: str, layers: range,
                         order_by: tuple[str, ...] = ("properties.ZIPCode",)) -> None:
    """Write one GeoJSON document for each of ``layers``, the values of the integer column ``layer``."""
    _write_documents(features, path, layer, layers, order_by)


def _write_documents(features: DataFrame, path: str, number: str, numbers: range, order_by: tuple[str, ...]) -> None:
    spark = features.sparkSession
    as_json = F.to_json(F.struct("type", "geometry", "properties"),
                        {"ignoreNullFields": "false"})
    keyed = features.select(F.col(number).cast("int").alias(number), as_json.alias("_json"),
                            *[F.col(c).alias(f"_k{i}") for i, c in enumerate(order_by)])
    in_document = Window.partitionBy(number).orderBy(*[f"_k{i}" for i in range(len(order_by))], "_json")
    body = keyed.select(
        number,
        F.lit(1).alias("_part"),
        F.row_number().over(in_document).alias("_pos"),
        F.when(F.row_number().over(in_document) == 1, F.col("_json"))
        .otherwise(F.concat(F.lit(","), F.col("_json"))).alias("value"))
    ends = spark.range(numbers.start, numbers.stop).select(F.col("id").cast("int").alias(number))
    heads = ends.select(number, F.lit(0).alias("_part"), F.lit(0).alias("_pos"), F.lit(HEADER).alias("value"))
    tails = ends.select(number, F.lit(2).alias("_part"), F.lit(0).alias("_pos"), F.lit(FOOTER).alias("value"))
    lines = body.unionByName(heads).unionByName(tails)
    (lines.repartition(len(numbers), number)
     .sortWithinPartitions(number, "_part", "_pos")
     .select(number, "value")
     .write.mode("overwrite").partitionBy(number).text(path))


def read_geojson(spark: SparkSession, path: str, *keep: str) -> DataFrame:
    """One row per Feature of the FeatureCollection documents under ``path``.

    ``keep`` names columns of the folder layout to return too, such as a layer's number.

    Each file is one document (parsed whole, so a document's size is
    bounded by its shard). Missing members read as NULL.
    """
    docs = spark.read.schema(schemas.FEATURE_COLLECTION).option("multiLine", "true").json(path)
    return docs.select(F.explode("features").alias("f"), *keep).select("f.type", "f.geometry", "f.properties", *keep)
