"""Tables that are replaced as a whole: readers see the last complete version.

A new version is written to a folder of its own. It counts once its row is in
the log, and that row is written last, as a single small file. So a load that
fails at any point leaves what is published as it was, on object stores too.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOG = "version long, folder string"


def _latest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    try:
        log = spark.read.schema(_LOG).parquet(f"{root}/log")
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return 0, None
        raise
    last = log.orderBy("version", "folder", ascending=False).first()
    return tuple(last) if last else (0, None)


def publish(table: DataFrame, root: str) -> None:
    """Make ``table`` the version that ``read_published`` returns."""
    spark, folder = table.sparkSession, f"data-{uuid.uuid4().hex}"
    table.write.parquet(f"{root}/{folder}")
    version = _latest(spark, root)[0] + 1
    spark.createDataFrame([(version, folder)], _LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The last version published under ``root``."""
    folder = _latest(spark, root)[1]
    if folder is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return spark.read.parquet(f"{root}/{folder}")
