"""Scores under windows of every length against a plain computation per account."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from wagewise import jobs
from wagewise.plans import loading
from wagewise.sources.tables import Tables


def test_every_window_equals_a_plain_computation(spark, sf0001):
    t = Tables(spark, sf0001)
    active = {r.account_number for r in loading.load_accounts(t.account_master).collect() if r.active_flag == 1}
    top = defaultdict(dict)
    for r in loading.load_transactions(t.txn_base)[0].where("dr_cr = 'C' AND amount > 0").collect():
        month = r.tran_date.year * 12 + r.tran_date.month - 1
        best = top[r.account_number].get(month)
        if best is None or (-r.amount, r.txn_id) < (-best[0], best[1]):
            top[r.account_number][month] = r.amount, r.txn_id
    cents = lambda a, b: (Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    expected = {}
    for end in range(2024 * 12, 2025 * 12):
        salaries = {}
        for account, months in top.items():
            seen = {m: v[0] for m, v in months.items() if m <= end}
            median = sorted(seen.values())[(len(seen) + 1) // 2 - 1] if seen else 0
            usual = {m: v for m, v in seen.items() if abs(v - median) * 4 <= median}
            if len(usual) >= 3 and account in active:
                salaries[account] = usual
        for length in range(1, 25):
            found = []
            for usual in salaries.values():
                inside = [v for m, v in usual.items() if m > end - length]
                if inside:
                    cp = cents(50 * (len(inside) * max(inside) + length * min(inside)), length * max(inside))
                    found.append((cp, min(cents(sum(inside), len(inside)), Decimal(100_000))))
            start = end - length + 1
            expected[dt.date(start // 12, start % 12 + 1, 1), dt.date((end + 1) // 12, (end + 1) % 12 + 1, 1) - dt.timedelta(1)] = (
                len(found), pytest.approx(float(sum(c for c, _ in found)) / len(found)) if found else None,
                sum(c > 50 for c, _ in found), sum(limit for _, limit in found) if found else None)
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.analysis_window_trial(spark, sf0001).collect()}
    assert got == expected
