"""Where to post patrols, and how to publish incidents without pointing at an address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysafe.functions.timeutil import utc_day

CELLS_PER_DEGREE = 256
POSTS = 20
FINEST_LEVEL = 11
LEAST_PLACES = 10


def recoded_at_valid_points(complaints: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Complaints with a borough, a point on the globe and a known code, with ``newID`` and ``Weight`` of that code."""
    codes = taxonomy.select(F.col("crimeID").alias("KY_CD"), "newID", "Weight")
    valid = F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180)
    return complaints.where(F.col("BORO_NM").isNotNull() & valid).join(codes, "KY_CD")


def _cell(degrees: str, per_degree: int) -> Column:
    return F.floor(F.col(degrees) * per_degree)


def patrol_posts(complaints: DataFrame, taxonomy: DataFrame, posts: int = POSTS) -> DataFrame:
    """Up to ``posts`` grid cells, each covering the most severity that earlier ones leave open in the 3 x 3 cells around it.

    Incidents are counted per cell, and each possible post gets the counts of
    its nine cells. A chosen post lowers the gain of the 25 cells around it and of no
    others. So the best ``25 * (posts - 1) + 1`` cells are sure to hold every
    choice, and only they go to the driver, however many cells there are.
    """
    cells = recoded_at_valid_points(complaints, taxonomy).groupBy(
        _cell("Latitude", CELLS_PER_DEGREE).alias("y"), _cell("Longitude", CELLS_PER_DEGREE).alias("x")).agg(
        F.count("*").alias("incidents"), F.sum("Weight").alias("severity"))
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    around = cells.withColumn("step", F.explode(steps)).groupBy(
        (F.col("y") + F.col("step.i")).alias("y"), (F.col("x") + F.col("step.j")).alias("x")).agg(
        F.sum("severity").alias("gain"), F.collect_list(F.struct("y", "x", "incidents", "severity")).alias("cells"))
    best = around.orderBy(F.desc("gain"), "y", "x").limit(25 * (posts - 1) + 1).collect()

    covered: set[tuple[int, int]] = set()
    rows = []
    for number in range(1, posts + 1):
        gains = []
        for place in best:
            new = [c for c in place.cells if (c.y, c.x) not in covered]
            gains.append((-sum(c.severity for c in new), place.y, place.x, sum(c.incidents for c in new)))
        less, y, x, incidents = min(gains, default=(0, 0, 0, 0))
        if not less:
            break
        covered |= {(y + i, x + j) for i in (-1, 0, 1) for j in (-1, 0, 1)}
        rows.append((number, (y + 0.5) / CELLS_PER_DEGREE, (x + 0.5) / CELLS_PER_DEGREE, incidents, -less))
    return complaints.sparkSession.createDataFrame(
        rows, "post int, Latitude double, Longitude double, incidents long, severity long")


def release_cells(places: DataFrame) -> DataFrame:
    """Map each finest grid cell (``fine_y``, ``fine_x``) to the cell (``level``, ``y``, ``x``) that its places are released in.

    From the finest level up, a cell with at least ``LEAST_PLACES`` open places
    releases them; open ones pass on to the cell around theirs. Places that
    never have enough company get no row.

    Cells of several levels share a block, so two exchanges serve all levels. A
    block is bounded, however busy a city is: by its number of finest cells in
    the first exchange, and in the second because each cell left open by then
    holds fewer than ``LEAST_PLACES``. Released cells are a block of their own.
    """
    per_degree = 1 << FINEST_LEVEL
    cells = places.groupBy(_cell("Latitude", per_degree).alias("fine_y"), _cell("Longitude", per_degree).alias("fine_x")).agg(
        F.count("*").alias("places")).select(
        "*", F.lit(FINEST_LEVEL).alias("level"), F.col("fine_y").alias("y"), F.col("fine_x").alias("x"),
        (F.col("places") >= LEAST_PLACES).alias("released"))

    def unless_released(column: Column, outer: Column) -> Column:
        return F.when(F.col("released"), column).otherwise(outer)

    reached = FINEST_LEVEL
    for coarsest in (FINEST_LEVEL // 2 + 1, 0):
        own, around = (F.struct(level.alias("level"), F.shiftright("y", up).alias("y"), F.shiftright("x", up).alias("x"))
                       for level, up in ((F.col("level"), 0), (F.lit(coarsest), reached - coarsest)))
        cells = cells.withColumn("block", unless_released(own, around)).repartition("block")
        for level in reversed(range(coarsest, reached)):
            cells = cells.withColumns({"level": unless_released(F.col("level"), F.lit(level)),
                                       **{c: unless_released(F.col(c), F.shiftright(c, 1)) for c in ("y", "x")}})
            company = F.sum("places").over(Window.partitionBy("block", "level", "y", "x"))
            cells = cells.withColumn("released", company >= LEAST_PLACES)
        reached = coarsest
    return cells.where("released").select("fine_y", "fine_x", "level", "y", "x")


def release_incidents(complaints: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Incidents with month, category and the centre of a grid cell that stands for at least ten places."""
    incidents = recoded_at_valid_points(complaints, taxonomy)
    cells = release_cells(incidents.select("Latitude", "Longitude").distinct())
    per_degree = 1 << FINEST_LEVEL
    placed = incidents.select(
        F.col("newID").alias("crimeID"), F.trunc(utc_day(F.col("RPT_DT")), "month").alias("month"),
        _cell("Latitude", per_degree).alias("fine_y"), _cell("Longitude", per_degree).alias("fine_x"))
    size = F.pow(F.lit(2.0), -F.col("level"))
    return placed.join(cells, ["fine_y", "fine_x"]).select(
        "crimeID", "month", ((F.col("y") + 0.5) * size).alias("Latitude"), ((F.col("x") + 0.5) * size).alias("Longitude"),
        size.alias("size"))
