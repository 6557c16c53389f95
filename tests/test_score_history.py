"""Score history: golden cases, the fold and the one-pass backfill agree, key checks, churn."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from wagewise.config import monthly_runs
from wagewise.plans import score_history as sh

SCHEMA = "run_seq int, account_number bigint, average_salary decimal(18,2), confidence_percentage decimal(5,2)"


def _scores(spark):
    # Made-up scores for the test: one account per behaviour.
    rows = []
    for k in range(1, 6):
        rows.append((k, 1, 50000, 10 * k))          # A: five runs, then capped salary in run 6
    rows += [(6, 1, 150000, 60),
             (1, 2, 40000, 25),                       # B: evicted after five absences
             (2, 3, 80000, 30), (5, 3, 100000, 50),   # C: gaps stay
             (6, 4, None, 70),                        # D: NULL salary gives NULL limit
             (5, 5, 60000, 40), (6, 5, 30000, None),  # E: divisor is the cp count
             (6, 6, 20000, None),                     # F: zero divisor, row stays
             (6, 7, None, None),                      # G: a date alone keeps no row
             (1, 8, 1000, 10), (4, 8, None, None), (7, 8, 2000, 20)]  # H: evicted, date of run 4 lost
    typed = [(r, a, None if s is None else Decimal(s), None if c is None else Decimal(c)) for r, a, s, c in rows]
    return spark.createDataFrame(typed, SCHEMA)


def _fold(spark, scores, runs):
    h = sh.empty_history(spark)
    for run in runs:
        h = sh.roll_score_history(h, scores.where(F.col("run_seq") == run.run_seq), run)
        h = spark.createDataFrame(h.collect(), sh.HISTORY_SCHEMA)
    return h


def test_golden_after_run_6(spark):
    runs = monthly_runs(6)
    got = {r.account_number: r for r in _fold(spark, _scores(spark), runs).collect()}
    assert set(got) == {1, 3, 4, 5, 6}  # 8 holds only NULLs in runs 2 to 6
    cp = lambda r: [None if v is None else float(v) for v in (r.cp_this, r.cp_last1, r.cp_last2, r.cp_last3, r.cp_last4)]
    lim = lambda r: [None if v is None else float(v) for v in (r.limit_this, r.limit_last1, r.limit_last2,
                                                               r.limit_last3, r.limit_last4)]
    a = got[1]
    assert cp(a) == [60, 50, 40, 30, 20] and lim(a) == [100000, 50000, 50000, 50000, 50000]
    assert (a.avg_cp, a.avg_limit) == (40.0, 60000.0)
    c = got[3]
    assert cp(c) == [None, 50, None, None, 30] and lim(c) == [None, 100000, None, None, 80000]
    assert (c.avg_cp, c.avg_limit) == (40.0, 90000.0)
    d = got[4]
    assert cp(d) == [70, None, None, None, None] and lim(d) == [None] * 5 and (d.avg_cp, d.avg_limit) == (70.0, 0.0)
    e = got[5]
    assert cp(e) == [None, 40, None, None, None] and lim(e) == [30000, 60000, None, None, None]
    assert (e.avg_cp, e.avg_limit) == (40.0, 90000.0)
    f = got[6]
    assert lim(f) == [20000, None, None, None, None] and f.avg_cp is None and f.avg_limit is None
    assert a.this_run_date == runs[5].run_ts and a.last4_run_date == runs[1].run_ts
    assert c.this_run_date is None and c.last1_run_date == runs[4].run_ts


def test_fold_and_backfill_agree_on_every_version(spark):
    runs = monthly_runs(9)
    scores = _scores(spark)
    versions = sh.score_history_versions(scores, runs)
    h = sh.empty_history(spark)
    for run in runs:
        h = sh.roll_score_history(h, scores.where(F.col("run_seq") == run.run_seq), run)
        h = spark.createDataFrame(h.collect(), sh.HISTORY_SCHEMA)
        assert_same_rows(rows_of(h), rows_of(versions.where(F.col("run_seq") == run.run_seq).drop("run_seq")))
    h8 = {r.account_number: r for r in versions.where("run_seq = 7").collect()}[8]
    assert h8.this_run_date == runs[6].run_ts and h8.last3_run_date is None  # run 4's date was lost


def test_fold_matches_backfill_on_tables(spark, sf001, tmp_path):
    from wagewise.sources.tables import Tables

    cs = Tables(spark, sf001).credit_score
    runs = monthly_runs(12)
    folded = sh.fold_score_history(spark, cs, runs, str(tmp_path))
    assert_same_rows(rows_of(folded), rows_of(sh.score_history_versions(cs, runs).where("run_seq = 12")
                                              .drop("run_seq")))
    # re-applying an applied run changes nothing
    assert not sh.apply_score_run(spark, cs, runs[6], str(tmp_path))
    assert_same_rows(rows_of(sh.read_history(spark, str(tmp_path))), rows_of(folded))


def test_run_with_null_or_repeated_account_is_rejected(spark, tmp_path):
    runs = monthly_runs(1)
    bad = spark.createDataFrame([(1, None, Decimal(1), Decimal(1))], SCHEMA)
    with pytest.raises(sh.RunKeyError):
        sh.apply_score_run(spark, bad, runs[0], str(tmp_path))
    dup = spark.createDataFrame([(1, 5, Decimal(1), Decimal(1)), (1, 5, Decimal(2), Decimal(2))], SCHEMA)
    with pytest.raises(sh.RunKeyError):
        sh.apply_score_run(spark, dup, runs[0], str(tmp_path / "b"))


def test_run_without_scores_still_shifts(spark):
    runs = monthly_runs(2)
    scores = _scores(spark).where("run_seq = 1")
    h = _fold(spark, scores, runs)
    a = {r.account_number: r for r in h.collect()}[1]
    assert a.cp_this is None and float(a.cp_last1) == 10.0


def test_churn_identity(spark, sf001):
    from wagewise import jobs

    prev = 0
    for r in jobs.score_history_churn(spark, sf001).orderBy("run_seq").collect():
        assert r.size == prev + r.inserted - r.evicted
        prev = r.size


def test_backfilled_history_then_incremental_run(spark, sf0001, tmp_path):
    """A history built by backfill accepts later runs one at a time, like the fold."""
    from wagewise.sources.tables import Tables

    cs = Tables(spark, sf0001).credit_score
    runs = monthly_runs(12)
    sh.backfill_score_history(spark, cs, runs[:8], str(tmp_path / "a"))
    a = sh.fold_score_history(spark, cs, runs, str(tmp_path / "a"))
    b = sh.fold_score_history(spark, cs, runs, str(tmp_path / "b"))
    assert_same_rows(rows_of(a), rows_of(b))


def test_run_dates_keep_wall_clock_in_any_session_zone(spark):
    runs = monthly_runs(2)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        h = _fold(spark, _scores(spark), runs)
        a = {r.account_number: r for r in h.collect()}[1]
        v = {r.account_number: r for r in sh.score_history_versions(_scores(spark), runs)
             .where("run_seq = 2").collect()}[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert a.this_run_date == runs[1].run_ts and a.last1_run_date == runs[0].run_ts
    assert v.this_run_date == runs[1].run_ts
