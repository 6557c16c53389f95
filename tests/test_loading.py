"""Loaders: merges are idempotent and order-free; status history closes versions."""

import datetime as dt

from tests.conftest import rows_of
from wagewise.plans import analytics, loading
from wagewise.sources.tables import Tables


def test_account_merge_is_idempotent_and_ignores_older_extracts(spark, odd):
    am = Tables(spark, odd).account_master
    once = loading.merge_accounts(am)
    twice = loading.merge_accounts(am, once)
    assert rows_of(once) == rows_of(twice)
    older = am.withColumn("updated_at", am.updated_at - __import__("pyspark.sql.functions", fromlist=["x"]).expr(
        "INTERVAL 3650 DAYS")).withColumn("active_flag", am.active_flag * 0 + 7)
    assert rows_of(loading.merge_accounts(older, once)) == rows_of(once)


def test_transactions_reload_is_stable(spark, odd, tmp_path):
    t = Tables(spark, odd)
    a, _ = loading.write_transactions(t.txn_base, str(tmp_path))
    first = rows_of(loading.read_loaded_transactions(spark, a))
    a, _ = loading.write_transactions(t.txn_base, str(tmp_path))
    assert rows_of(loading.read_loaded_transactions(spark, a)) == first


def test_status_history_merge(spark):
    # Made-up account versions for the test.
    schema = ("account_number bigint, customer_code bigint, active_flag int, product string, branch_code string, "
              "holder_name string, open_date date, updated_at timestamp_ntz")
    d, t0 = dt.date(2020, 1, 1), dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([(1, 10, 1, "SAV", "B1", "a", d, t0), (2, 20, 1, "CUR", "B1", "b", d, t0)], schema)
    hist = analytics.merge_status_history(first)
    later = spark.createDataFrame([(1, 10, 0, "SAV", "B1", "a", d, dt.datetime(2024, 6, 1))], schema)
    merged = {(r.account_number, r.valid_from): r for r in analytics.merge_status_history(later, hist).collect()}
    assert merged[(1, t0)].valid_to == dt.datetime(2024, 6, 1) and not merged[(1, t0)].is_current
    assert merged[(1, dt.datetime(2024, 6, 1))].is_current
    assert merged[(2, t0)].is_current and merged[(2, t0)].valid_to is None


def test_balance_quarantine(spark, tmp_path):
    from decimal import Decimal as D

    d1, d2 = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    # Made-up readings for the test: a repeat, a NULL and a conflicting pair.
    rows = [(1, d1, D("10.00")), (1, d1, D("10.00")), (1, d2, None), (2, d1, D("5.00")), (2, d1, D("6.00"))]
    df = spark.createDataFrame(rows, "account_number bigint, tran_date date, balance decimal(18,2)")
    loaded, quarantine = loading.write_balances(df, str(tmp_path))
    assert rows_of(spark.read.parquet(loaded).select("account_number", "tran_date", "balance")) == [(1, d1, 10.0)]
    q = rows_of(spark.read.parquet(quarantine).select("account_number", "tran_date", "balance", "reason"))
    assert q == [(1, d2, None, "balance_null"), (2, d1, 5.0, "conflicting_balance"),
                 (2, d1, 6.0, "conflicting_balance")]
