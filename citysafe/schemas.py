"""Declared schemas of the inputs, intermediates and outputs.

Reads use these instead of schema inference, so a CSV is scanned once and a
column's type never depends on the values that happen to be in a file.
"""

from pyspark.sql import types as T

COMPLAINTS = T.StructType([
    T.StructField("CMPLNT_NUM", T.LongType()),
    T.StructField("CMPLNT_FR_DT", T.TimestampType()),
    T.StructField("RPT_DT", T.TimestampType()),
    T.StructField("KY_CD", T.IntegerType()),
    T.StructField("OFNS_DESC", T.StringType()),
    T.StructField("LAW_CAT_CD", T.StringType()),
    T.StructField("BORO_NM", T.StringType()),
    T.StructField("ADDR_PCT_CD", T.IntegerType()),
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longitude", T.DoubleType()),
])

AREAS = T.StructType([
    T.StructField("ZIPCode", T.IntegerType()),
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longitude", T.DoubleType()),
    T.StructField("Neighborhood", T.StringType()),
    T.StructField("Borough", T.StringType()),
])

TAXONOMY = T.StructType([
    T.StructField("crimeID", T.IntegerType()),
    T.StructField("crimeType", T.StringType()),
    T.StructField("newType", T.StringType()),
    T.StructField("newID", T.IntegerType()),
    T.StructField("Weight", T.IntegerType()),
])

SHAPES = T.StructType([
    T.StructField("geometry", T.StringType()),
    T.StructField("coordinates", T.StringType()),
    T.StructField("postalcode", T.IntegerType()),
])

INCIDENTS = T.StructType([
    T.StructField("crimeID", T.IntegerType()),
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longitude", T.DoubleType()),
    T.StructField("ZIPCode", T.IntegerType()),
])

REPORT = T.StructType([
    T.StructField("ZIPCode", T.IntegerType()),
    T.StructField("Safety_Score", T.DoubleType()),
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longitude", T.DoubleType()),
    T.StructField("Neighborhood", T.StringType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.StringType()),
])

RING_NUMBERS = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", RING_NUMBERS),
    ])),
    T.StructField("properties", T.StructType([
        T.StructField("ZIPCode", T.IntegerType()),
        T.StructField("Safety_Score", T.DoubleType()),
    ])),
])

FEATURE_COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(FEATURE)),
])

CATEGORY_COUNTS = T.StructType([
    T.StructField("Crime_Type", T.StringType()),
    T.StructField("Crimes_Count", T.LongType()),
])
