"""Default rates and loan offers against brute force; loans and scores are made up for the tests."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from wagewise import jobs
from wagewise.config import monthly_runs
from wagewise.plans import risk
from wagewise.sources.tables import Tables

SCORES = "run_seq int, account_number long, average_salary decimal(18,2), confidence_percentage decimal(5,2)"


def falling_rates(groups):
    """Least-squares falling fit by the max-min formula: every value lies between averages over neighbouring ranges."""
    rate = lambda a, b: sum(g[2] for g in groups[a:b]) / sum(g[1] for g in groups[a:b])
    n = len(groups)
    return [min(max(rate(a, b) for b in range(k + 1, n + 1)) for a in range(k + 1)) for k in range(n)]


def test_pools_have_the_least_squared_error():
    rng = random.Random(3)
    for _ in range(200):
        groups = [(Decimal(k), n := rng.randint(1, 6), rng.randint(0, n)) for k in range(rng.randint(0, 12))]
        pools = risk.pool(groups)
        assert [risk.rate_at(pools, cp) for cp, *_ in groups] == pytest.approx(falling_rates(groups))
        assert all(a[3] / a[2] > b[3] / b[2] for a, b in itertools.pairwise(pools))


def test_default_probability_counts_loans_at_the_confidence_of_their_day(spark, sf001):
    t, runs = Tables(spark, sf001), monthly_runs(12)
    scores = {(r.run_seq, r.account_number): r.confidence_percentage for r in t.credit_score.collect()}
    used = {}
    for loan in t.small_loan.collect():
        run = max((r.run_seq for r in runs if r.run_ts.date() <= loan.granted_on), default=None)
        cp = scores.get((run, loan.account_number))
        if loan.written_off is not None and cp is not None:
            n, lost = used.get(cp, (0, 0))
            used[cp] = n + 1, lost + loan.written_off
    expected = risk.pool([(cp, *used[cp]) for cp in sorted(used)])
    found = jobs.default_probability(spark, sf001).orderBy("cp_from").collect()
    assert [tuple(r)[:4] for r in found] == expected
    _, report = risk.default_probability(risk.loans_with_confidence(t.small_loan, t.credit_score, runs))
    assert report["held_out_squared_error"] < report["held_out_squared_error_of_one_rate"] and report["held_out_loans"] > 50


def plan(scores, pools, share=Decimal("0.4")):
    rows = sorted((-cp, account, min(salary, Decimal(100_000))) for _, account, salary, cp in scores
                  if cp is not None and salary is not None and salary > 0)
    left, found = int(sum((r[2] for r in rows), Decimal(0)) * share * 100) / Decimal(100), {}
    for cp, account, limit in rows:
        offer = min(limit, left)
        left -= offer
        if offer:
            rate = risk.rate_at(pools, -cp)
            found[account] = (-cp, limit, offer, None if rate is None else pytest.approx(float(offer) * rate))
    return found


def test_offers_fill_the_budget(spark):
    rng = random.Random(6)
    pools = [(Decimal(20), Decimal(30), 10, 5), (Decimal(45), Decimal(60), 10, 2)]
    rates = spark.createDataFrame([(*p, p[3] / p[2]) for p in pools], risk.RATES_SCHEMA)
    for n in (0, 1, 7, 2_000):
        scores = [(12, 10**13 + rng.randint(0, 10**9), rng.choice([None, Decimal(0), Decimal(rng.randint(1, 20_000_000)) / 100]),
                   rng.choice([None, Decimal(50), Decimal(rng.randint(0, 100))])) for _ in range(n)]
        frame = spark.createDataFrame(scores, SCORES)
        for known, p in ((rates, pools), (rates.limit(0), [])):
            got = {r.account_number: tuple(r)[1:] for r in risk.lending_plan(frame, known).collect()}
            assert got == plan(scores, p)
    tied = [(12, k, Decimal(100), Decimal(50)) for k in range(-5, 6)]
    assert {r.account_number: r.offer for r in risk.lending_plan(spark.createDataFrame(tied, SCORES), rates).collect()} == {
        -5: 100, -4: 100, -3: 100, -2: 100, -1: 40}


def test_offers_on_real_tables(spark, odd):
    rates = [tuple(r)[:4] for r in jobs.default_probability(spark, odd).orderBy("cp_from").collect()]
    scores = [tuple(r) for r in Tables(spark, odd).credit_score.where("run_seq = 12").select(
              "run_seq", "account_number", "average_salary", "confidence_percentage").collect()]
    assert {r.account_number: tuple(r)[1:] for r in jobs.lending_plan(spark, odd).collect()} == plan(scores, rates)


def test_no_loans(spark):
    none = spark.createDataFrame([], "small_loan_id long, account_number long, granted_on date, amount decimal(18,2), written_off int")
    rates, report = risk.default_probability(risk.loans_with_confidence(none, spark.createDataFrame([], SCORES), monthly_runs(12)))
    assert rates.count() == 0 and report["held_out_squared_error"] is None
    early = none.sparkSession.createDataFrame([(1, 1, dt.date(2023, 1, 1), Decimal(5), 1)], none.schema)
    assert risk.loans_with_confidence(early, spark.createDataFrame([(1, 1, Decimal(5), Decimal(5))], SCORES), monthly_runs(12)).count() == 0
