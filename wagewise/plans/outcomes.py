"""What became of loans: outcomes by the confidence at the time, and borrowers whose salary stopped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.config import LIMIT_CAP, RunSpec
from wagewise.functions import loan_limit


def loan_outcome_by_score(loans: DataFrame, accounts: DataFrame, credit_score: DataFrame,
                          runs: list[RunSpec]) -> DataFrame:
    """Loans and defaults by the confidence that applied when each loan was granted.

    A loan's run is the latest one dated on or before its sanction date, and
    its confidence the highest that this run gave any of the customer's
    accounts. Scores are reduced to one row per customer and run before loans
    meet them, so a loan counts once however many accounts its customer has.
    """
    run = F.lit(0)
    for r in sorted(runs, key=lambda r: r.run_ts):
        run = F.when(F.col("sanction_date") >= F.lit(r.run_ts.date()), r.run_seq).otherwise(run)
    best = (credit_score.join(accounts.select("account_number", "customer_code"), "account_number")
            .groupBy("run_seq", "customer_code")
            .agg(F.max("confidence_percentage").alias("cp"), F.lit(True).alias("scored")))
    cp = F.col("cp")
    band = (F.when(F.col("run_seq") == 0, "no_run").when(F.col("scored").isNull(), "unscored")
            .when(cp.isNull(), "null").when(cp <= 20, "le20").when(cp <= 30, "20_30")
            .when(cp <= 40, "30_40").when(cp <= 50, "40_50").otherwise("gt50"))
    defaulted = F.col("status") == "NPA"
    return (loans.withColumn("run_seq", run).join(best, ["run_seq", "customer_code"], "left")
            .groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if(defaulted).alias("npa_loans"),
                 (F.count_if(defaulted) / F.count(F.lit(1))).alias("npa_share"),
                 F.sum("sanctioned_amount").cast("decimal(28,2)").alias("sanctioned"),
                 F.sum(F.when(defaulted, F.col("outstanding_amount"))).cast("decimal(28,2)").alias("npa_outstanding")))


def salary_stop_watchlist(detected: DataFrame, accounts: DataFrame, loans: DataFrame, scores: DataFrame,
                          since: dt.date, cap: int = LIMIT_CAP) -> DataFrame:
    """Customers with an open loan whose detected salary credits all date from before ``since``.

    ``scores`` holds one run. Credits, loans and limits are each reduced to
    one row per customer before they are joined; a salary that moved to
    another account of the customer has not stopped.
    """
    owners = accounts.where(F.col("customer_code").isNotNull()).select("account_number", "customer_code")
    salary = (detected.join(owners, "account_number").groupBy("customer_code")
              .agg(F.max("tran_date").alias("last_salary_date"),
                   F.count_distinct("salary_month").alias("salary_months"),
                   F.avg(F.col("amount").cast("double")).alias("average_salary"))
              .where(F.col("last_salary_date") < F.lit(since)))
    owed = (loans.where(F.col("status") != "CLOSED").groupBy("customer_code")
            .agg(F.count(F.lit(1)).alias("open_loans"),
                 F.sum("outstanding_amount").cast("decimal(28,2)").alias("outstanding")))
    limits = (scores.dropDuplicates(["account_number"]).join(owners, "account_number").groupBy("customer_code")
              .agg(F.sum(loan_limit("average_salary", cap)).cast("decimal(28,2)").alias("latest_limit")))
    return (salary.join(owed, "customer_code").join(limits, "customer_code", "left")
            .select("customer_code", "last_salary_date", "salary_months", "average_salary", "open_loans",
                    "outstanding", "latest_limit"))
