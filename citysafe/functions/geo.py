"""Planar geometry and borough matching keys."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Euclidean distance in raw degrees, sqrt(dLat^2 + dLon^2).

    Deliberately planar: the score assigns points to centroids the same way
    the original scoring did, not by great-circle distance.
    """
    d_lat = lat1 - lat2
    d_lon = lon1 - lon2
    return F.sqrt(d_lat * d_lat + d_lon * d_lon)


def borough_key(borough: Column) -> Column:
    """Upper-case a centroid borough by Unicode rules, without trimming.

    Complaints match on their borough text as typed, so only the centroid
    side is normalised; case, blanks and Unicode form of complaints matter.
    """
    return F.upper(borough)


@F.pandas_udf(StringType())
def loose_borough_key(borough: pd.Series) -> pd.Series:
    """Borough text without spaces at its end, upper-cased and composed (NFC); for distinct spellings, not for every row."""
    return borough.map(lambda text: unicodedata.normalize("NFC", text.rstrip(" ").upper()), na_action="ignore")
