"""Laws of the score and the summaries."""

from pyspark.sql import functions as F

from citysafe.operators import scoring, summaries
from citysafe.sources.tables import read_table
from tests.conftest import tables_dir


def _scores(df):
    return {r["ZIPCode"]: r["Safety_Score"] for r in df.collect()}


def test_scores_in_range_and_duplicate_invariant(spark):
    folder = tables_dir("odd")
    history = read_table(spark, folder, "incident_history")
    taxonomy = read_table(spark, folder, "taxonomy")
    base = _scores(scoring.area_scores(history, taxonomy))
    assert all(v is None or 0.0 <= v <= 100.0 for v in base.values())
    doubled = _scores(scoring.area_scores(history.unionByName(history), taxonomy))
    assert base.keys() == doubled.keys()
    for z, v in base.items():
        assert (v is None and doubled[z] is None) or abs(v - doubled[z]) < 1e-9


def test_scores_ignore_partitioning(spark):
    folder = tables_dir("odd")
    history = read_table(spark, folder, "incident_history")
    taxonomy = read_table(spark, folder, "taxonomy")
    a = _scores(scoring.area_scores(history, taxonomy))
    b = _scores(scoring.area_scores(history.repartition(7, "Latitude"), taxonomy))
    assert a.keys() == b.keys()
    for z in a:
        assert (a[z] is None and b[z] is None) or abs(a[z] - b[z]) < 1e-9


def test_distinct_counts_sum_to_known_incidents(spark):
    folder = tables_dir("odd")
    history = read_table(spark, folder, "incident_history")
    taxonomy = read_table(spark, folder, "taxonomy")
    known = history.join(taxonomy.select("newID").distinct(),
                         history["crimeID"] == F.col("newID"), "left_semi").count()
    counts = summaries.counts_by_category(history, taxonomy, fanout=False)
    assert counts.agg(F.sum("Crimes_Count")).first()[0] == known


def test_fanout_counts_divide_by_taxonomy_rows(spark):
    folder = tables_dir("odd")
    history = read_table(spark, folder, "incident_history")
    taxonomy = read_table(spark, folder, "taxonomy")
    m = {r["newType"]: r["m"] for r in taxonomy.groupBy("newType").agg(F.count("*").alias("m")).collect()}
    for r in summaries.counts_by_category(history, taxonomy).collect():
        assert r["Crimes_Count"] % m[r["Crime_Type"]] == 0


def test_zero_range_term_is_null_not_error(spark):
    cells = spark.createDataFrame([(1, 10, 4), (1, 11, 4), (2, 10, 1), (2, 11, 3)],
                                  "crimeID int, ZIPCode int, X_n_i long")
    got = {(r["crimeID"], r["ZIPCode"]): r["norm"] for r in scoring.normalized_cells(cells).collect()}
    assert got == {(1, 10): None, (1, 11): None, (2, 10): 0.0, (2, 11): 1.0}


def test_sql_over_views_matches_report(spark):
    from citysafe.plans import reports
    from citysafe.plans.oracle import report_sql
    from citysafe.sources.tables import sql_over_views
    folder = tables_dir("odd")
    got = sql_over_views(spark, {"incident_history": read_table(spark, folder, "incident_history")},
                         report_sql("cell_counts"))
    want = reports.cell_counts(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_star_join_without_fanout_counts_each_incident_once(spark):
    from citysafe.operators.summaries import star_join
    from citysafe.sources.tables import read_areas
    folder = tables_dir("odd")
    history = read_table(spark, folder, "incident_history")
    taxonomy = read_table(spark, folder, "taxonomy")
    areas = read_areas(spark, folder)
    once = star_join(history, taxonomy, areas, fanout=False).count()
    known = (history.join(taxonomy.select("newID").distinct(), history["crimeID"] == F.col("newID"), "left_semi")
             .join(areas.select("ZIPCode"), "ZIPCode", "left_semi").count())
    assert once == known


def test_report_lag_profile_counts_match_brute_force(spark):
    from citysafe.operators.audits import report_lag_profile
    folder = tables_dir("odd")
    complaints = read_table(spark, folder, "complaints")
    taxonomy = read_table(spark, folder, "taxonomy")
    label = {r["crimeID"]: r["newType"] for r in taxonomy.collect()}
    want = {}
    for r in complaints.select("BORO_NM", "KY_CD", "CMPLNT_FR_DT", "RPT_DT").collect():
        if r["CMPLNT_FR_DT"] is None:
            continue
        key = (r["BORO_NM"], label.get(r["KY_CD"]))
        days = (r["RPT_DT"] - r["CMPLNT_FR_DT"]).total_seconds() / 86400.0
        n, late = want.get(key, (0, 0))
        want[key] = (n + 1, late + (days > 30))
    got = {(r["BORO_NM"], r["Crime_Type"]): (r["complaints"], r["late"])
           for r in report_lag_profile(complaints, taxonomy).collect()}
    assert got == want
