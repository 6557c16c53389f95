"""Jobs that keep state: one run per call, stops after each step, replays and reloads."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from wagewise.config import monthly_run, monthly_runs
from wagewise.functions import canonical_text
from wagewise.plans import analytics, kpi, loading, publishing, scoring, scoring_run
from wagewise.plans import score_history as sh
from wagewise.sources.tables import Tables
from wagewise.streaming import upsert


def test_one_run_per_call_equals_all_runs_in_one_call(spark, sf0001, tmp_path):
    t, runs = Tables(spark, sf0001), monthly_runs(4)
    log = kpi.kpi_log(spark, t, runs).cache()
    for run in runs:
        kpi.fold_kpi_history(spark, log, [run], str(tmp_path / "single"))
        sh.fold_score_history(spark, t.credit_score, [run], str(tmp_path / "single"))
    single = rows_of(kpi.fold_kpi_history(spark, log, runs, str(tmp_path / "single")))
    assert_same_rows(single, rows_of(kpi.fold_kpi_history(spark, log, runs, str(tmp_path / "all"))))
    assert_same_rows(single, rows_of(kpi.backfill_kpi_history(spark, log, runs, str(tmp_path / "backfill"))))
    assert_same_rows(rows_of(sh.read_history(spark, str(tmp_path / "single"))),
                     rows_of(sh.backfill_score_history(spark, t.credit_score, runs, str(tmp_path / "backfill"))))


def test_a_bad_run_leaves_the_runs_before_it(spark, sf0001, tmp_path):
    scores, runs = Tables(spark, sf0001).credit_score, monthly_runs(3)
    bad = scores.union(scores.where("run_seq = 3").limit(1))
    with pytest.raises(sh.RunKeyError):
        sh.fold_score_history(spark, bad, runs, str(tmp_path))
    assert_same_rows(rows_of(sh.read_history(spark, str(tmp_path))),
                     rows_of(sh.fold_score_history(spark, scores, runs[:2], str(tmp_path / "good"))))


@pytest.mark.parametrize("mode", ["dynamic", "static"])
def test_a_replayed_batch_changes_nothing(spark, tmp_path, monkeypatch, mode):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    target, stage = str(tmp_path / "target"), str(tmp_path / "stage")
    # Adds up, so merging a batch twice would show.
    total = lambda rows: rows.groupBy("k", "p").agg(F.sum("n").alias("n"))
    batch = lambda *rows: spark.createDataFrame(rows, "k long, p int, n long")
    merge = lambda rows, number: upsert.upsert_partitions(spark, rows, target, stage, number, ["k"], "p", total)
    try:
        merge(batch((1, 1, 10), (2, 2, 5), (3, 1, 1)), 0)
        merge(batch((1, 1, 1), (2, 2, 1)), 1)
        merge(batch((1, 1, 1), (2, 2, 1)), 1)
        expected = [(1, 1, 11), (2, 2, 6), (3, 1, 1)]
        read = lambda: sorted((r.k, r.p, r.n) for r in spark.read.parquet(target).collect())
        assert read() == expected

        def stop(*_):
            raise RuntimeError("stopped before the swap")

        with monkeypatch.context() as m:
            m.setattr(upsert, "_replace", stop)
            with pytest.raises(RuntimeError):
                merge(batch((1, 1, 1), (4, 3, 7)), 2)
        merge(batch((1, 1, 1), (4, 3, 7)), 2)
        assert read() == [(1, 1, 12), (2, 2, 6), (3, 1, 1), (4, 3, 7)]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


@pytest.mark.parametrize("step", ["publish_run", "_backup_once", "clear_release"])
def test_publishing_stopped_after_any_step_publishes_only_released_runs(spark, sf0001, tmp_path, monkeypatch, step):
    t, (first, second) = Tables(spark, sf0001), monthly_runs(2)
    layout, history = publishing.Layout(str(tmp_path / "p")), str(tmp_path / "h")
    publishing.set_signal(spark, layout, t.check_signal, "scoring", "publish", 1)
    original = getattr(publishing, step)

    def stop(*args, **options):
        if step != "clear_release":
            original(*args, **options)
        raise RuntimeError(f"stopped at {step}")

    with monkeypatch.context() as m:
        m.setattr(publishing, step, stop)
        with pytest.raises(RuntimeError):
            publishing.daily_publish(spark, t, first, layout, history, timeout_s=0, poll_s=0)
    assert not publishing.daily_publish(spark, t, second, layout, history, timeout_s=0, poll_s=0)
    assert publishing.released_runs(spark, layout) == [first.run_seq]
    assert not publishing.read_signal(publishing.current_signals(spark, layout, t.check_signal), "scoring", "publish")
    assert_same_rows(rows_of(sh.read_history(spark, history)),
                     rows_of(sh.fold_score_history(spark, t.credit_score, [first], str(tmp_path / "straight"))))


def test_loading_a_corrected_extract_equals_a_fresh_load(spark, odd, tmp_path):
    raw = Tables(spark, odd).txn_base
    fixed = raw.withColumn("amount", F.coalesce("amount", F.lit(decimal.Decimal("5.00"))))
    loading.write_transactions(raw, str(tmp_path / "t"))
    again, fresh = loading.write_transactions(fixed, str(tmp_path / "t")), loading.write_transactions(fixed, str(tmp_path / "f"))
    for a, b in zip(again, fresh):
        assert_same_rows(rows_of(spark.read.parquet(a)), rows_of(spark.read.parquet(b)))


def test_every_null_balance_is_quarantined(spark, odd):
    raw = Tables(spark, odd).balance_summary
    quarantine = loading.load_balances(raw)[1]
    assert quarantine.where("reason = 'balance_null'").count() == raw.where("balance IS NULL").count()


def test_confidence_just_below_a_half_is_not_rounded_up(spark):
    cents = decimal.Decimal
    fact = spark.createDataFrame([(1, 12, cents("50094.98"), cents("50099.99"))],
                                 "account_number long, salary_months int, min_salary decimal(18,2), max_salary decimal(18,2)")
    detected = spark.createDataFrame([(1, dt.date(2024, 5, 1), cents("50095.00"))],
                                     "account_number long, tran_date date, amount decimal(18,2)")
    (row,) = scoring.score_accounts(fact, detected, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()
    assert row.confidence_percentage == cents("99.99")


def test_audit_sample_ignores_how_files_are_split(spark, sf001):
    read = lambda: rows_of(analytics.audit_sample(Tables(spark, sf001).txn_base))
    whole = read()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert read() == whole and len(whole) > 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_runs_without_salaries_keep_their_row(spark):
    scores = spark.createDataFrame([(1, decimal.Decimal("5.00")), (2, None)], "run_seq int, average_salary decimal(18,2)")
    assert {(r.run_seq, r.n) for r in analytics.salary_quantiles_per_run(scores).collect()} == {(1, 1), (2, 0)}


def test_all_outer_white_space_is_removed(spark):
    (row,) = spark.createDataFrame([("\t cr \n",)], "x string").select(canonical_text("x").alias("y")).collect()
    assert row.y == "CR"


def test_a_scoring_run_stopped_midway_ends_like_a_straight_one(spark, sf0001, tmp_path, monkeypatch):
    run, stopped, straight = monthly_run(13), str(tmp_path / "stopped"), str(tmp_path / "straight")

    def stop(*args, **options):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(kpi, "fold_kpi_history", stop)
        with pytest.raises(RuntimeError):
            scoring_run.scoring_run(spark, sf0001, run, stopped, timeout_s=0)
    for state in (stopped, straight):
        assert scoring_run.scoring_run(spark, sf0001, run, state, timeout_s=0)
    tables = [scoring_run.RunTables(spark, sf0001, state) for state in (stopped, straight)]
    for name in publishing.ARCHIVED_TABLES:
        a, b = (rows_of(t.get(name)) for t in tables)
        assert_same_rows(a, b)
        assert a
    assert_same_rows(*(rows_of(sh.read_history(spark, state)) for state in (stopped, straight)))
