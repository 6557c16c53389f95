"""Retention estimates against exact counts, stored month by month or at once."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from wagewise.plans import cohorts
from wagewise.sources.tables import Tables


def test_estimates_stay_within_their_error(spark, sf001):
    txn = Tables(spark, sf001).txn_base
    active = defaultdict(set)
    for account, day in txn.select("account_number", "tran_date").distinct().collect():
        if account is not None and day is not None:
            active[day.replace(day=1)].add(account)
    months = sorted(active)
    folder = f"{spark.sparkContext.getConf().get('spark.checkpoint.dir')}/retention-test"
    cohorts.add_months(txn, folder, months[:-2])
    cohorts.add_months(txn, folder, months[-2:])
    cohorts.add_months(txn, folder, months[-1:])
    found = {(r[0], r[1]): r[2] for r in cohorts.retention(spark, folder).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a < b}
    for (a, b), estimate in found.items():
        assert abs(estimate - len(active[a] & active[b])) <= max(1, 0.05 * len(active[a] | active[b]))


def test_large_months_stay_within_their_error(spark):
    rows = spark.range(400_000).select(F.col("id").alias("account_number"), F.explode(F.when(
        F.col("id") % 4 == 0, F.array(F.lit(dt.date(2024, 1, 5)), F.lit(dt.date(2024, 2, 5)))).otherwise(
        F.array(F.when(F.col("id") % 4 == 1, F.lit(dt.date(2024, 1, 9))).otherwise(F.lit(dt.date(2024, 2, 9)))))).alias("tran_date"))
    folder = f"{spark.sparkContext.getConf().get('spark.checkpoint.dir')}/retention-large"
    cohorts.add_months(rows, folder)
    found = cohorts.retention(spark, folder).collect()
    assert len(found) == 1 and abs(found[0].active_both - 100_000) < 0.03 * 400_000
    assert cohorts.retention(spark, f"{folder}-none").count() == 0
