"""Load CSV exports whose column types nobody declared.

All values of a column are looked at, in one pass. Each type is tested by
itself, and a type fits if no value speaks against it. Such answers can be
merged in any order, so the types don't depend on how the file is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citysafe.functions.numbers import DOUBLE_PATTERN, INTEGER_PATTERN
from citysafe.sources.csv_io import csv_reader

#: Date and time in ISO-8601, with a zone.
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
#: From the narrowest to the widest, with the form of a value; text fits any other.
TYPES = {"int": INTEGER_PATTERN, "bigint": INTEGER_PATTERN, "double": DOUBLE_PATTERN, "timestamp": TIMESTAMP_PATTERN}


def _value(text: Column, kind: str) -> Column:
    """The text as a value of that type; NULL if it isn't one."""
    return F.when(text.rlike(TYPES[kind]), text.try_cast(kind)) if kind in TYPES else text


def infer_types(raw: DataFrame) -> DataFrame:
    """One row per text column: ``column_name``, the narrowest ``type`` that fits, and the number of empty fields."""
    def summary(name: str) -> Column:
        text = F.nullif(F.col(f"`{name}`"), F.lit(""))
        fits = [F.coalesce(F.bool_and(F.when(text.isNotNull(), _value(text, kind).isNotNull())), F.lit(False)).alias(kind)
                for kind in TYPES]
        return F.struct(F.lit(name).alias("column_name"), *fits, F.count_if(text.isNull()).alias("missing"))

    rows = raw.agg(F.array(*[summary(name) for name in raw.columns]).alias("columns")).select(F.inline("columns"))
    kind = F.coalesce(*[F.when(F.col(kind), kind) for kind in TYPES], F.lit("string"))
    return rows.select("column_name", kind.alias("type"), "missing")


def load_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The export with the types found, and what ``infer_types`` says about its columns."""
    raw = csv_reader(spark, enforceSchema="false").csv(path)
    found = infer_types(raw).collect()  # one row per column
    types = spark.createDataFrame(found, "column_name string, type string, missing long")
    typed = [_value(F.nullif(F.col(f"`{row.column_name}`"), F.lit("")) if row.type != "string" else F.col(f"`{row.column_name}`"),
                    row.type).alias(row.column_name) for row in found]
    return raw.select(*typed), types
