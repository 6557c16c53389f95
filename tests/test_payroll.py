"""Payroll jobs against brute force over small made-up series, orders and credits."""

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from wagewise import jobs
from wagewise.operators.asof import latest_before
from wagewise.plans import payroll
from wagewise.sources.tables import Tables

DAY = dt.date(2024, 1, 28)


def test_latest_reading_before_each_event(spark):
    rng = random.Random(1)
    day = lambda: DAY + dt.timedelta(rng.randint(0, 90))
    events = [(k, rng.choice([1, 1, 1, 2, None]), day()) for k in range(120)]
    readings = [(rng.choice([1, 1, 2, 3]), day(), rng.randint(0, 9)) for _ in range(60)]
    found = latest_before(spark.createDataFrame(events, "id int, key int, at date"),
                          spark.createDataFrame(readings, "key int, seen date, value int"), "key", "at", "seen")
    got = {r.id: tuple(r.reading) if r.reading else None for r in found.collect()}
    assert got == {k: max(((s, v) for key, s, v in readings if key == of and s < at), default=None) for k, of, at in events}


def match(orders, credits):
    """Each order in turn takes the earliest credit left."""
    left, found = sorted(credits, key=lambda c: (c[2], c[0])), {}
    for order, account, day, amount in sorted(orders, key=lambda o: (o[2], o[0])):
        fits = [c for c in left if c[1] == account and c[3] == amount and day <= c[2] <= day + dt.timedelta(3)]
        found[order] = (fits[0][0], fits[0][2]) if fits else (None, None)
        if fits:
            left.remove(fits[0])
    return found


def test_orders_take_the_earliest_credit_left(spark):
    rng = random.Random(5)
    row = lambda k, span: (k, rng.choice([1, 1, 1, 2]), DAY + dt.timedelta(rng.randint(0, span)), Decimal(rng.choice([10, 10, 20])))
    orders = [row(k, 60) for k in range(250)] + [row(k, 4) for k in range(250, 330)]
    credits = [row(1_000 + k, 62) for k in range(250)] + [row(2_000 + k, 6) for k in range(70)]
    found = payroll.match_payroll_orders(
        spark.createDataFrame([(*o, "Mill") for o in orders], "order_id long, account_number long, pay_date date, amount decimal(18,2), employer string"),
        spark.createDataFrame(credits, "txn_id long, account_number long, tran_date date, amount decimal(18,2)"))
    assert {r.order_id: (r.txn_id, r.tran_date) for r in found.collect()} == match(orders, credits)


def test_matches_on_real_tables(spark, odd, sf0001):
    for folder in (odd, sf0001):
        orders = [tuple(r) for r in Tables(spark, folder).payroll_order.select("order_id", "account_number", "pay_date", "amount").collect()]
        credits = [tuple(r) for r in jobs.load_transactions(spark, folder).where("dr_cr = 'C'")
                   .select("txn_id", "account_number", "tran_date", "amount").collect()]
        by_key, expected = defaultdict(lambda: ([], [])), {}
        for side, rows in enumerate((orders, credits)):
            for r in rows:
                by_key[r[1], r[3]][side].append(r)
        for pair in by_key.values():
            expected |= match(*pair)
        found = jobs.payroll_employer_match(spark, folder)
        assert found.columns == ["order_id", "employer", "account_number", "pay_date", "amount", "txn_id", "tran_date"]
        assert {r.order_id: (r.txn_id, r.tran_date) for r in found.collect()} == expected and found.count() == len(orders)


def cheapest_split(amounts):
    """Level starts of the cheapest of all splits."""
    n = len(amounts)
    median = lambda x: sorted(x)[(len(x) + 1) // 2 - 1]
    splits = []
    for later in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), later):
            edges = [0, *cuts, n]
            levels = [amounts[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, levels)) >= 3:
                cost = sum(2 * abs(x - median(level)) for level in levels for x in level) + later * median(amounts)
                splits.append((cost, later, cuts))
    return [0, *min(splits)[2]] if splits else []


def test_levels_equal_the_cheapest_of_all_splits():
    rng = random.Random(7)
    for _ in range(400):
        amounts = [rng.choice([1, 2, 2, 3, 5, 9]) * rng.choice([10, 10, 11]) for _ in range(rng.randint(0, 13))]
        assert payroll.level_starts(amounts) == cheapest_split(amounts)


def test_change_points_cover_every_month(spark, sf0001):
    t = Tables(spark, sf0001)
    from wagewise.plans import analytics, loading

    income = analytics.salary_income_monthly(loading.load_transactions(t.txn_base)[0])
    series = defaultdict(dict)
    for r in payroll.monthly_salaries(t.payroll_order, income, dt.date(2022, 1, 1)).collect():
        assert r.month not in series[r.account_number]
        series[r.account_number][r.month] = r.amount
    found = defaultdict(list)
    for r in jobs.salary_change_points(spark, sf0001).orderBy("account_number", "from_month").collect():
        found[r.account_number].append(r)
    assert set(found) == {a for a, s in series.items() if len(s) >= 3}
    for account, levels in found.items():
        months = sorted(series[account])
        starts = payroll.level_starts([int(series[account][m] * 100) for m in months])
        assert [r.from_month for r in levels] == [months[k] for k in starts]
        before = None
        for r, start, end in zip(levels, starts, [*starts[1:], len(months)]):
            inside = sorted(series[account][m] for m in months[start:end])
            assert (r.to_month, r.months, r.salary) == (months[end - 1], len(inside), inside[(len(inside) + 1) // 2 - 1])
            assert r.change == (None if before is None else r.salary - before)
            before = r.salary
    assert found


def test_no_orders(spark):
    none = spark.createDataFrame([], "order_id long, employer string, account_number long, pay_date date, amount decimal(18,2)")
    credits = spark.createDataFrame([(1, 1, DAY, Decimal(5))], "txn_id long, account_number long, tran_date date, amount decimal(18,2)")
    assert payroll.match_payroll_orders(none, credits).count() == 0
    monthly = none.select("account_number", F.col("pay_date").alias("month"), F.col("amount").cast("decimal(28,2)").alias("amount"))
    assert payroll.salary_change_points(monthly).count() == 0
