"""A small hand-worked city used by several tests (all rows made up)."""

from pyspark.sql import functions as F

from citysafe.functions.geo import borough_key

AREAS = [  # in file order
    (10002, 0.0, 0.0, "Alpha", "North"),
    (10001, 0.0, 2.0, "Alpha", "North"),
    (10003, 4.0, 0.0, "Beta", "North"),
    (20001, 0.0, 0.5, "Gamma", "South Side"),
    (20002, 9.0, 9.0, "Delta", "South Side"),
    (20003, -9.0, -9.0, "Epsilon", "South Side"),
]

TAXONOMY = [
    (1, "PETTY THEFT", "THEFT", 10, 6),
    (2, "THEFT, GRAND", "THEFT", 10, 6),
    (3, "ASSAULT 3", "ASSAULT", 20, 9),
    (4, "ARSON", "ARSON", 30, 8),
    (5, "GAMBLING", "GAMBLING", 40, 3),
]

# (CMPLNT_NUM, KY_CD, OFNS_DESC, BORO_NM, Latitude, Longitude, placed ZIP or None)
COMPLAINTS = [
    (1, 1, "a", "NORTH", 0.0, 0.5, 10002),      # on another borough's centroid
    (2, 2, "a", "NORTH", 0.0, 1.0, 10002),      # tie: first areas row wins
    (3, 1, None, "NORTH", 0.0, 0.0, 10002),
    (4, 1, "a", "NORTH", 0.0, 2.0, 10001),
    (5, 2, "a", "NORTH", 0.0, 3.0, 10001),
    (6, 1, "a", "NORTH", 4.0, 0.0, 10003),
    (7, 3, "a", "NORTH", 0.0, 0.0, 10002),
    (7, 3, "a", "NORTH", 0.0, 0.0, 10002),      # exact repeat is kept
    (9, 3, "a", "SOUTH SIDE", 0.0, 0.5, 20001),
    (10, 3, "a", "SOUTH SIDE", 0.0, 0.0, 20001),
    (11, 3, "a", "SOUTH SIDE", 1.0, 1.0, 20001),
    (12, 3, "a", "North", 0.0, 0.0, 0),          # case mismatch: ZIP 0
    (13, 4, "a", "NORTH", 0.0, 2.0, 10001),      # zero-range category
    (14, 4, "a", "SOUTH SIDE", 50.0, 50.0, 20002),  # no distance limit
    (15, 99, "a", "NORTH", 0.0, 0.0, 10002),     # unknown code: placed, not recoded
    (16, 10, "a", "NORTH", 0.0, 0.0, 10002),     # a category id is not a raw code
    (17, 1, "a", None, 0.0, 0.0, None),          # no borough
    (18, 1, "a", "NORTH", None, 0.0, None),      # no latitude
]

SHAPES = [
    ("MultiPolygon", "0;0;1;0;1;1;0;0", 10002),
    ("MultiPolygon", "2;0;3;0;3;1;2;0", 10001),
    ("MultiPolygon", "4;0;5.50;0;5;1;4;0;", 10001),
    ("MultiPolygon", "0;2;1;2;1;3;0;2", 20001),
    ("MultiPolygon", "9;9;10;9;10;10;9;9", 20002),
    ("MultiPolygon", "7;7;8;7;8;8;7;7", 99999),
]


def areas_df(spark):
    rows = [(i,) + r for i, r in enumerate(AREAS)]
    df = spark.createDataFrame(rows, "ord int, ZIPCode int, Latitude double, Longitude double, "
                                     "Neighborhood string, Borough string")
    return df.withColumn("BoroughKey", borough_key(F.col("Borough")))


def taxonomy_df(spark):
    return spark.createDataFrame(TAXONOMY, "crimeID int, crimeType string, newType string, newID int, Weight int")


def complaints_df(spark):
    rows = [r[:6] for r in COMPLAINTS]
    df = spark.createDataFrame(rows, "CMPLNT_NUM long, KY_CD int, OFNS_DESC string, BORO_NM string, "
                                     "Latitude double, Longitude double")
    return (df.withColumn("CMPLNT_FR_DT", F.lit(None).cast("timestamp"))
            .withColumn("RPT_DT", F.lit("2024-01-01 00:00:00").cast("timestamp"))
            .withColumn("LAW_CAT_CD", F.lit("FELONY"))
            .withColumn("ADDR_PCT_CD", F.lit(1)))


def shapes_df(spark):
    return spark.createDataFrame(SHAPES, "geometry string, coordinates string, postalcode int")
