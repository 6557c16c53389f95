"""Approximate and sampled queries obey their error laws against exact answers."""

import math

from tests.conftest import duck
from wagewise import jobs


def test_distinct_accounts_within_error(spark, sf001):
    got = {r.tran_date: (r.rows, r.approx_accounts) for r in jobs.approx_distinct_accounts_daily(spark, sf001).collect()}
    exact = dict((d, (n, a)) for d, n, a in duck(sf001).execute(
        "SELECT tran_date, count(*), count(DISTINCT account_number) FROM txn_base "
        "WHERE tran_date IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    errs = []
    for d, (n, a) in exact.items():
        assert got[d][0] == n
        errs.append(abs(got[d][1] - a) / max(a, 1))
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def _rank_ok(con, table_sql, group_cols, value_col, result_rows, p):
    """Some occurrence of each returned value has a rank within max(1, 0.01 n) of ceil(p n)."""
    for row in result_rows:
        key, value = row
        where = " AND ".join(f"{c} IS NOT DISTINCT FROM ?" for c in group_cols)
        n, below, upto = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE {value_col} < ?), count(*) FILTER (WHERE {value_col} <= ?) "
            f"FROM ({table_sql}) WHERE {where}", [value, value, *key]).fetchone()
        target = math.ceil(p * n)
        tol = max(1, 0.01 * n)
        assert upto > below, (key, value)
        assert below + 1 - tol <= target <= upto + tol, (key, value, below, upto, target)


def test_transaction_quantiles_rank_error(spark, sf001):
    res = jobs.txn_amount_quantiles(spark, sf001).collect()
    con = duck(sf001)
    src = ("SELECT tran_code, date_trunc('month', tran_date)::DATE AS month, amount FROM txn_base "
           "WHERE amount IS NOT NULL AND tran_date IS NOT NULL")
    sample = res[:: max(1, len(res) // 60)]
    _rank_ok(con, src, ["tran_code", "month"], "amount", [((r.tran_code, r.month), r.p50) for r in sample], 0.5)
    _rank_ok(con, src, ["tran_code", "month"], "amount", [((r.tran_code, r.month), r.p90) for r in sample], 0.9)


def test_salary_quartiles_rank_error(spark, sf001):
    res = jobs.salary_quantiles_per_run(spark, sf001).collect()
    con = duck(sf001)
    src = "SELECT run_seq, average_salary FROM credit_score WHERE average_salary IS NOT NULL"
    for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        _rank_ok(con, src, ["run_seq"], "average_salary", [((r.run_seq,), getattr(r, col)) for r in res], p)
    counts = dict(con.execute(f"SELECT run_seq, count(*) FROM ({src}) GROUP BY 1").fetchall())
    assert {r.run_seq: r.n for r in res} == counts


def test_audit_sample_laws(spark, sf001):
    a = jobs.audit_sample_transactions(spark, sf001)
    b = jobs.audit_sample_transactions(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    from wagewise.sources.tables import Tables

    base = Tables(spark, sf001).txn_base
    assert a.exceptAll(base).count() == 0
    sizes = {r.channel: r["count"] for r in a.groupBy("channel").count().collect()}
    for r in base.groupBy("channel").count().collect():
        n = r["count"]
        k = sizes.get(r.channel, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
