"""Patterns of incidents over time: near repeats, surges and forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysafe.functions.geo import planar_distance
from citysafe.functions.timeutil import utc_day

NEAR = 0.002  # degrees
#: Just beyond it, so that rounding loses no neighbour.
_REACH = NEAR * 1.001
WITHIN_DAYS = 14
_WITHIN = WITHIN_DAYS * 86_400_000_000  # microseconds
#: Side of a grid cell whose points all lie near one another.
CELL = 0.0014
#: Sides of a patch of space and time, in which incidents are looked for together.
PATCH = 8 * CELL
PATCH_TIME = 4 * _WITHIN

BASELINE_WEEKS = 12
LEAST_SURGE = 5
MONTHS_AVERAGED = (3, 6, 9, 12, 18, 24)
MONTHS_TESTED = 6


def near_repeats(complaints: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per category: incidents, and how many of them follow another one close by within two weeks.

    No pairs are listed. Incidents are exchanged once, by patches of space and
    time; those close to a patch, or up to two weeks before it, are copied into
    it, so that all else happens inside a patch. Most repeats show in their own
    grid cell, where everything is near: there each incident needs only the
    latest earlier one with another number. What is left over in a cell lies
    more than two weeks apart; only that looks through the whole patch.
    """
    codes = taxonomy.select(F.col("crimeID").alias("KY_CD"), F.col("newID").alias("crimeID"))
    incidents = complaints.where("BORO_NM is not null").join(codes, "KY_CD").select(
        "crimeID", F.col("Latitude").alias("y"), F.col("Longitude").alias("x"), F.unix_micros("CMPLNT_FR_DT").alias("t"),
        F.col("CMPLNT_NUM").alias("number")).where("crimeID is not null and y is not null and x is not null and t is not null")

    def patches(first: Column, last: Column, side: float) -> Column:
        return F.explode(F.sequence(F.floor(first / side), F.floor(last / side)))

    y, x, t, number = (F.col(c) for c in ("y", "x", "t", "number"))
    patch = ["crimeID", "patch_y", "patch_x", "patch_t"]
    around = (incidents.withColumn("patch_y", patches(y - _REACH, y + _REACH, PATCH))
              .withColumn("patch_x", patches(x - _REACH, x + _REACH, PATCH))
              .withColumn("patch_t", patches(t, t + _WITHIN, PATCH_TIME)).repartition(*patch))

    # Incidents without a number follow none and are followed by none, so they have cells of their own.
    cells = around.withColumns({"cell_y": F.when(number.isNotNull(), F.floor(y / CELL)), "cell_x": F.floor(x / CELL)})
    cell = Window.partitionBy(*patch, "cell_y", "cell_x")
    in_order = cell.orderBy("t", "number")
    before = {c: F.lag(c).over(in_order) for c in ("t", "number")}
    # The latest time with another number: that before the run of rows with this one.
    cells = cells.withColumn("other_t", F.when(before["number"] != number, before["t"])).withColumn(
        "other_t", F.last("other_t", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    cells = cells.withColumn("latest", F.max(F.struct("t", "number", "other_t")).over(
        cell.orderBy("t").rangeBetween(Window.unboundedPreceding, -1)))
    last_other = F.when(F.col("latest.number") != number, F.col("latest.t")).otherwise(F.col("latest.other_t"))
    follows = F.coalesce(last_other >= t - _WITHIN, F.lit(False))

    # Copies are there to be found and ask nothing themselves.
    at_home = ((F.floor(y / PATCH) == F.col("patch_y")) & (F.floor(x / PATCH) == F.col("patch_x"))
               & (F.floor(t / PATCH_TIME) == F.col("patch_t")))
    left_over = cells.where(at_home & ~follows).groupBy(*patch, "y", "x", "t", "number").agg(F.count("*").alias("n"))
    others = around.groupBy(*patch, y.alias("at_y"), x.alias("at_x"), t.alias("at_t")).agg(
        F.min("number").alias("least"), F.max("number").alias("greatest"))
    matches = [left_over[c] == others[c] for c in patch] + [
        F.col("at_t") < t, F.col("at_t") >= t - _WITHIN, planar_distance(y, x, F.col("at_y"), F.col("at_x")) <= NEAR,
        (F.col("least") != number) | (F.col("greatest") != number)]
    alone = left_over.join(others, matches, "left_anti").groupBy(left_over["crimeID"]).agg(F.sum("n").alias("alone"))

    found = incidents.groupBy("crimeID").agg(F.count("*").alias("incidents")).join(alone, "crimeID", "left").na.fill(0, "alone")
    repeats = F.col("incidents") - F.col("alone")
    return found.select("crimeID", "incidents", repeats.alias("near_repeats"), (repeats / F.col("incidents")).alias("share"))


def _per_period(incidents: DataFrame, zips: DataFrame, period: Column, step: str) -> DataFrame:
    """``n`` incidents per ZIP and ``period``, zeros included, from the first to the last period with any."""
    counts = incidents.join(zips, "ZIPCode", "left_semi").groupBy("ZIPCode", period.alias("period")).agg(F.count("*").alias("n"))
    ends = counts.agg(F.min("period").alias("first"), F.max("period").alias("last")).where("first is not null")
    # One row of bounds beside a row per ZIP: the calendar grows with neither.
    calendar = zips.select("ZIPCode").distinct().join(F.broadcast(ends)).select(
        "ZIPCode", F.explode(F.sequence("first", "last", F.expr(f"interval {step}"))).alias("period"))
    return calendar.join(counts, ["ZIPCode", "period"], "left").na.fill(0, "n")


def surge_alerts(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Weeks in which a ZIP has far more incidents than in the twelve weeks before.

    The limit is the mean plus three standard deviations. It is tested in whole
    numbers: with S and Q the sum and the sum of squares of the m weeks before,
    n is above it if m*n > S and (m*n - S)^2 > 9*(m*Q - S^2).
    """
    weekly = _per_period(incidents, areas, F.trunc(utc_day(F.col("RPT_DT")), "week"), "7 days")
    earlier = Window.partitionBy("ZIPCode").orderBy("period").rowsBetween(-BASELINE_WEEKS, -1)
    n, m, s, q = F.col("n").cast("decimal(18,0)"), F.lit(BASELINE_WEEKS), F.col("s"), F.col("q")
    spread = m * q - s * s
    judged = weekly.withColumns({"weeks": F.count("*").over(earlier), "s": F.sum(n).over(earlier).cast("decimal(18,0)"),
                                 "q": F.sum((n * n).cast("decimal(36,0)")).over(earlier).cast("decimal(36,0)")})
    above = (m * n > s) & ((m * n - s) * (m * n - s) > 9 * spread)
    mean = s.cast("double") / m
    return judged.where((F.col("weeks") == BASELINE_WEEKS) & (F.col("n") >= LEAST_SURGE) & above).select(
        "ZIPCode", F.col("period").alias("week"), F.col("n").alias("incidents"), mean.alias("expected"),
        (mean + 3 * F.sqrt(spread.cast("double")) / m).alias("upper"))


def forecast_incidents(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Forecast each ZIP's incidents in the latest month, from the months before, and in the month after it.

    A forecast is the mean of the ZIP's last months. How many months is learned
    from the past alone: of ``MONTHS_AVERAGED``, the number with the least error
    over the ``MONTHS_TESTED`` months before the one that is forecast.
    """
    monthly = _per_period(incidents, areas, F.trunc(utc_day(F.col("RPT_DT")), "month"), "1 month")
    last = monthly.agg(F.max("period").alias("last")).where("last is not null")
    after = areas.select("ZIPCode").distinct().join(F.broadcast(last)).select(
        "ZIPCode", F.add_months("last", 1).alias("period"), F.lit(None).cast("long").alias("n"))
    by_zip = Window.partitionBy("ZIPCode").orderBy("period")
    means = monthly.unionByName(after).select(
        "ZIPCode", "period", "n", F.lag("n").over(by_zip).alias("repeated"),
        F.row_number().over(Window.partitionBy("ZIPCode").orderBy(F.desc("period"))).alias("back"),
        *[F.avg("n").over(by_zip.rowsBetween(-m, -1)).alias(f"m{m}") for m in MONTHS_AVERAGED])
    each = F.array(*[F.struct(F.lit(m).alias("months"), F.col(f"m{m}").alias("mean")) for m in MONTHS_AVERAGED])
    means = means.select("ZIPCode", "period", "n", "repeated", "back", F.inline(each))
    # Month 1 is the one after the latest, month 2 the latest.
    tests = means.withColumn("at", F.explode(F.array(F.lit(1), F.lit(2)))).where(
        (F.col("back") > F.col("at")) & (F.col("back") <= F.col("at") + MONTHS_TESTED))
    errors = tests.groupBy("at", "months").agg(F.sum(F.abs(F.col("mean") - F.col("n"))).alias("error"))
    best = errors.where("error is not null").groupBy("at").agg(F.min_by("months", F.struct("error", "months")).alias("best"))
    chosen = means.where("back <= 2").join(best, F.col("back") == F.col("at"), "left").where(
        F.col("months") == F.coalesce("best", F.lit(MONTHS_AVERAGED[0])))
    return chosen.select("ZIPCode", F.col("period").alias("month"), F.coalesce("mean", F.lit(0.0)).alias("predicted"),
                         F.col("n").alias("actual"), "repeated")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Absolute error over the latest month, of the forecast and of repeating the month before it."""
    known = forecast.where("actual is not null")
    return known.groupBy("month").agg(
        F.sum(F.abs(F.col("predicted") - F.col("actual"))).alias("error"),
        F.sum(F.abs(F.coalesce("repeated", F.lit(0)) - F.col("actual"))).cast("double").alias("repeated_error"))


def _month(ts: str) -> Column:
    """Months since year 0 of a timestamp, in UTC."""
    day = utc_day(F.col(ts))
    return F.year(day) * 12 + F.month(day) - 1


def nowcast_incidents(complaints: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Incidents of each category and month reported so far, and how many to expect once all reports are in.

    Chain ladder: of the incidents that are at least k months old, the growth in
    the k-th month after the offence tells how much younger months still have to
    grow. With lag the months until the report and age those until the latest
    one, an incident counts as known before month k of growth if lag < k <= age.
    Running sums over lags and ages so give every growth factor without listing
    the months that an incident has been known for.
    """
    reports = complaints.agg(F.min(_month("RPT_DT")).alias("first"), F.max(_month("RPT_DT")).alias("latest"))
    codes = taxonomy.select(F.col("crimeID").alias("KY_CD"), F.col("newID").alias("crimeID"))
    incidents = complaints.dropna(subset=["BORO_NM", "Latitude", "CMPLNT_FR_DT"]).join(codes, "KY_CD")
    counts = incidents.groupBy("crimeID", _month("CMPLNT_FR_DT").alias("offence"), _month("RPT_DT").alias("report")).agg(
        F.count("*").alias("n"))
    # One row of bounds beside every count.
    counts = counts.join(F.broadcast(reports), F.col("offence").between(F.col("first"), F.col("latest")))
    lag, age = F.greatest(F.col("report") - F.col("offence"), F.lit(0)), F.col("latest") - F.col("offence")
    none = F.lit(0).cast("long")
    both = F.array(F.struct(lag.alias("k"), F.col("n").alias("late"), none.alias("aged")),
                   F.struct(age.alias("k"), none.alias("late"), F.col("n").alias("aged")))
    steps = counts.select("crimeID", "latest", F.inline(both)).groupBy("crimeID", "latest", "k").agg(
        F.sum("late").alias("late"), F.sum("aged").alias("aged"))
    by_step = Window.partitionBy("crimeID").orderBy("k")
    known = F.sum(F.col("late") - F.col("aged")).over(by_step.rowsBetween(Window.unboundedPreceding, -1))
    growth = steps.withColumn("known", known).withColumn(
        "growth", F.when(F.col("known") > 0, 1 + F.col("late") / F.col("known")).otherwise(1.0))
    to_come = F.coalesce(F.product("growth").over(by_step.rowsBetween(1, Window.unboundedFollowing)), F.lit(1.0))
    month = F.col("latest") - F.col("k")
    return growth.withColumn("to_come", to_come).where("aged > 0").select(
        "crimeID", F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)).alias("month"),
        F.col("aged").alias("reported"), (F.col("aged") * F.col("to_come")).alias("expected"))
