"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysafe.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node ``id`` with ``component``, the smallest id that its links reach.

    ``links`` has two columns of ids; direction, repeats and self-links don't
    matter. Each round ties a node's neighbours to the smallest of them, first
    the larger neighbours, then the smaller ones, which shortens paths by
    about half; it ends when nothing changes, so long chains take a few more
    rounds but never come apart. Rounds are written to the shared scratch
    folder, so a lost executor costs no more than the current one.
    """
    spark = links.sparkSession
    a, b = (F.col(f"`{c}`") for c in links.columns)

    def stored(edges: DataFrame) -> DataFrame:
        path = scratch_path(spark, "components")
        edges.distinct().write.parquet(path)
        return spark.read.parquet(path)

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")))  # u >= v
    before, now = None, state(edges)
    while before != now:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        edges = both.where("v >= u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        tied = edges.join(least, "u")
        edges = stored(tied.select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v"))
                       .unionByName(tied.select("u", F.col("m").alias("v"))))
        before, now = now, state(edges)
    return edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
