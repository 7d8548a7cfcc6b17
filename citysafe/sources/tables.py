"""Load the project tables from a folder of Parquet files.

Each table lives in ``<folder>/<name>.parquet``. Only ``areas`` needs more
than a plain read: its file order breaks distance ties, so it gets an
``ord`` column from the Parquet row index, which is stable however Spark
splits the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysafe.functions.geo import borough_key

TABLES = ("complaints", "incident_history", "areas", "taxonomy", "shapes")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``ord``: the 0-based row position in file order.

    Rows are ordered by file path, then by their index inside the Parquet
    file. Meant for small dimension files; the numbering window has no
    partition key.
    """
    order = Window.orderBy(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return df.withColumn("ord", (F.row_number().over(order) - 1).cast("int"))


def read_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas with ``ord`` (file order) and ``BoroughKey`` (upper-cased borough)."""
    areas = with_file_order(read_table(spark, tables_dir, "areas"))
    return areas.withColumn("BoroughKey", borough_key(F.col("Borough")))


def register_views(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = TABLES) -> None:
    """Expose the tables as temporary views under their names, for SQL.

    ``areas`` is registered with its ``ord`` and ``BoroughKey`` columns.
    """
    for name in names:
        df = read_areas(spark, tables_dir) if name == "areas" else read_table(spark, tables_dir, name)
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Run ``query`` with each DataFrame of ``tables`` visible as a view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
