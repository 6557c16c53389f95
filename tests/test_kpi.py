import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, duck, rows_of
from wagewise import jobs, statements
from wagewise.plans import kpi


def test_kpi_report_matches_duckdb(spark, sf001):
    assert_matches_sql(jobs.kpi_report(spark, sf001), duck(sf001), statements.LATEST_KPI_REPORT_SQL)


def test_disbursement_matches_duckdb(spark, sf001):
    df = jobs.disbursement_by_threshold_per_run(spark, sf001)
    assert_matches_sql(df, duck(sf001), statements.DISBURSEMENT_BY_THRESHOLD_SQL)
    for r in df.collect():
        assert r.scored >= r.cp_gt_20 >= r.cp_gt_30 >= r.cp_gt_40 >= r.cp_gt_50


def test_eligible_by_product_matches_duckdb(spark, odd):
    assert_matches_sql(jobs.eligible_by_product_per_run(spark, odd), duck(odd), statements.ELIGIBLE_BY_PRODUCT_SQL)


def test_run_log_agrees_with_single_reports(spark, sf0001):
    log = jobs.kpi_run_log(spark, sf0001)
    from wagewise.config import monthly_run
    from wagewise.sources.tables import Tables

    for k in (1, 7, 12):
        single = kpi.kpi_report(spark, Tables(spark, sf0001), monthly_run(k))
        assert rows_of(log.where(F.col("run_seq") == k).drop("run_seq")) == rows_of(single)


def _report(spark, values):
    return spark.createDataFrame(values, "description string, label string, value string")


def test_kpi_history_golden(spark):
    """Hand-worked history after four runs: shift, gaps, eviction, date differences."""
    runs = [
        [("active_accounts", None, "10"), ("eligible_by_product", "X", "5"),
         ("max_disbursement_cp_gt_50", None, None), ("run_date", None, "2020-02-27 09:00:00"),
         ("analysis_date_range", None, "a")],
        [("active_accounts", None, "12"), ("eligible_by_product", "Y", "4"),
         ("max_disbursement_cp_gt_50", None, None), ("run_date", None, "2020-02-28 09:00:00"),
         ("analysis_date_range", None, "b")],
        [("active_accounts", None, "15"), ("max_disbursement_cp_gt_50", None, None),
         ("run_date", None, "2020-03-01 09:00:00"), ("analysis_date_range", None, "c")],
        [("active_accounts", None, "14"), ("eligible_by_product", "Y", "6"),
         ("max_disbursement_cp_gt_50", None, None), ("run_date", None, "2020-03-02 09:00:00"),
         ("analysis_date_range", None, "d"), ("eligible_by_product", None, "1"),
         ("eligible_by_product", "0", "2")],
    ]
    h = kpi.empty_kpi_history(spark)
    for r in runs:
        h = kpi.roll_kpi_history(h, _report(spark, r))
    got = {(r.description, r.label): r for r in h.collect()}
    a = got[("active_accounts", None)]
    assert (a.this_run, a.last1_run, a.last2_run) == ("14", "15", "12")
    assert (float(a.diff_this_last1), float(a.diff_last1_last2)) == (-1.0, 3.0)
    assert ("eligible_by_product", "X") not in got
    y = got[("eligible_by_product", "Y")]
    assert (y.this_run, y.last1_run, y.last2_run) == ("6", None, "4")
    assert y.diff_this_last1 is None and y.diff_last1_last2 is None
    assert ("max_disbursement_cp_gt_50", None) not in got
    d = got[("run_date", None)]
    assert (float(d.diff_this_last1), float(d.diff_last1_last2)) == (1.0, 2.0)
    rng = got[("analysis_date_range", None)]
    assert (rng.this_run, rng.last1_run, rng.last2_run) == ("d", "c", "b")
    assert rng.diff_this_last1 is None
    # NULL and '0' labels stay separate keys
    assert got[("eligible_by_product", None)].this_run == "1"
    assert got[("eligible_by_product", "0")].this_run == "2"


def test_kpi_history_fold_is_idempotent(spark, sf0001, tmp_path):
    from wagewise.config import monthly_runs
    from wagewise.sources.tables import Tables

    runs = monthly_runs(4)
    log = kpi.kpi_log(spark, Tables(spark, sf0001), runs)
    first = rows_of(kpi.fold_kpi_history(spark, log, runs, str(tmp_path)))
    again = rows_of(kpi.fold_kpi_history(spark, log, runs, str(tmp_path)))
    assert first == again
    assert {r[0] for r in first} >= {"run_date", "active_accounts"}


def test_run_date_text_in_any_session_zone(spark):
    from wagewise.config import monthly_run

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        rows = {r.description: r.value for r in kpi.calendar_metrics(spark, [monthly_run(12)]).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows == {"run_date": "2025-01-01 08:00:00", "analysis_date_range": "2024-01-01-to-2024-12-31"}
