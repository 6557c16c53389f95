"""Salary detection, account eligibility, scoring facts, segments and scores.

These stages turn loaded transactions into the stage tables the KPI and
history jobs read. The rules are configurable defaults:

* a salary credit is an account's largest credit of a calendar month whose
  amount lies within ``tolerance`` of the account's lower-median monthly
  top credit, for accounts with at least ``min_months`` such months;
* confidence = 100 x (w_reg x regularity + w_stab x stability), with
  regularity = min(salary months / window months, 1) and
  stability = min salary / max salary.

Per-account logic runs as windows partitioned by account over at most one
candidate per account and month, so no account's raw rows are gathered in
one place: the monthly reduction before it combines on the map side.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewise.config import LIMIT_CAP
from wagewise.functions import loan_limit, month_start
from wagewise.operators.windowing import in_window

DETECTED_COLUMNS = ["txn_id", "account_number", "salary_month", "tran_date", "amount"]


#: What the stages group by. Jobs that score several runs at once put the run before the account.
ACCOUNT = ("account_number",)


def largest_credits(credits: DataFrame, *keys) -> DataFrame:
    """The largest credit for each combination of ``keys``, that with the smallest txn_id among equals."""
    best = F.max(F.struct("amount", (-F.col("txn_id")).alias("neg_id"), "tran_date")).alias("best")
    grouped = credits.groupBy(*keys).agg(best)
    return grouped.select(*grouped.columns[:-1], "best.amount", (-F.col("best.neg_id")).alias("txn_id"),
                          "best.tran_date")


def received_credits(loaded_txn: DataFrame) -> DataFrame:
    """Credits that brought money in."""
    return loaded_txn.where((F.col("dr_cr") == "C") & (F.col("amount") > 0))


def usual_salaries(top: DataFrame, tolerance: str = "0.25", min_months: int = 3,
                   by: tuple[str, ...] = ACCOUNT) -> DataFrame:
    """Of monthly top credits, those near their account's median, if it has ``min_months`` of them."""
    by_acct = Window.partitionBy(*by)
    ranked = (top.withColumn("_rn", F.row_number().over(by_acct.orderBy("amount", "txn_id")))
              .withColumn("_n", F.count(F.lit(1)).over(by_acct)))
    median = F.max(F.when(F.col("_rn") == F.floor((F.col("_n") + 1) / 2), F.col("amount"))).over(by_acct)
    tol = F.lit(Decimal(tolerance))
    marked = (ranked.withColumn("_m", median)
              .withColumn("_ok", F.abs(F.col("amount") - F.col("_m")) <= tol * F.col("_m")))
    counted = marked.withColumn("_good", F.sum(F.col("_ok").cast("int")).over(by_acct))
    return counted.where(F.col("_ok") & (F.col("_good") >= min_months)).select(
        *(c for c in by if c not in DETECTED_COLUMNS), *DETECTED_COLUMNS)


def detect_salary(loaded_txn: DataFrame, tolerance: str = "0.25", min_months: int = 3) -> DataFrame:
    """Detected salary credits: one row per qualifying monthly top credit."""
    top = largest_credits(received_credits(loaded_txn), "account_number", month_start("tran_date").alias("salary_month"))
    return usual_salaries(top, tolerance, min_months)


def build_salary_metrics(detected: DataFrame, start, end, by: tuple[str, ...] = ACCOUNT) -> DataFrame:
    """Per account: salary months and average, lowest and highest salary in the window."""
    return (in_window(detected, start, end).groupBy(*by)
            .agg(F.count_distinct("salary_month").cast("int").alias("salary_months"),
                 F.avg(F.col("amount").cast("double")).alias("avg_salary"),
                 F.min("amount").alias("min_salary"), F.max("amount").alias("max_salary")))


def filter_accounts(current_accounts: DataFrame, detected: DataFrame, start, end,
                    by: tuple[str, ...] = ACCOUNT) -> DataFrame:
    """Active current accounts with at least one detected salary credit in the window."""
    credits = (in_window(detected, start, end).groupBy(*by)
               .agg(F.count(F.lit(1)).alias("salary_credits")))
    return (current_accounts.where(F.col("active_flag") == 1)
            .select("account_number", "customer_code", "product")
            .join(credits, "account_number", "inner"))


def monthly_balances(balances: DataFrame) -> DataFrame:
    """(account_number, tran_date, balance, readings): each month's balances added up, under its first day."""
    return (balances.groupBy("account_number", month_start("tran_date").alias("tran_date"))
            .agg(F.sum("balance").alias("balance"), F.count("balance").alias("readings")))


def build_score_fact(eligible: DataFrame, metrics: DataFrame, balances: DataFrame, loan_facts: DataFrame,
                     start, end, by: tuple[str, ...] = ACCOUNT) -> DataFrame:
    """Scoring fact: salary metrics, product, average window balance and has-loan flag.

    ``balances`` are readings, or sums of ``readings`` readings each.
    """
    readings = F.sum("readings") if "readings" in balances.columns else F.count("balance")
    bal = (in_window(balances, start, end).groupBy(*by)
           .agg((F.sum("balance").cast("double") / readings).alias("avg_balance")))
    borrowers = (loan_facts.where(F.col("customer_code").isNotNull()).select("customer_code").distinct()
                 .withColumn("_loan", F.lit(1)))
    return (eligible.join(metrics, list(by), "left")
            .join(bal, list(by), "left")
            .join(borrowers, "customer_code", "left")
            .select(*by, "product", "salary_months", "avg_salary", "min_salary",
                    "max_salary", "avg_balance", F.coalesce("_loan", F.lit(0)).alias("has_loan")))


def salary_segment(salary: Column, bounds: tuple[float, float, float] = (25000, 50000, 100000)) -> Column:
    """Salary band: A below the first bound ... D at or above the last."""
    b1, b2, b3 = bounds
    return F.when(salary < b1, "A").when(salary < b2, "B").when(salary < b3, "C").when(salary.isNotNull(), "D")


def assign_segments(fact: DataFrame) -> DataFrame:
    """Salary band per account."""
    return fact.select("account_number", "avg_salary", salary_segment(F.col("avg_salary")).alias("segment"))


def exact_scores(total: Column, credits: Column, salary_months: Column, lowest: Column, highest: Column,
                 window_months: Column, weights: tuple[str, str] = ("0.5", "0.5")) -> tuple[Column, Column]:
    """average_salary and confidence_percentage from what a window holds, exact and rounded half up.

    All arithmetic is on integers (amounts in cents), so rounding never
    depends on binary floating point.
    """
    whole = lambda c: c.cast("decimal(38,0)")
    # Integer division: a decimal one would round to a few places before the floor.
    halves_up = lambda a, b: whole(F.call_function("div", 2 * a + b, 2 * b)) / 100
    w1, w2 = Fraction(weights[0]), Fraction(weights[1])
    a1, b1, a2, b2 = w1.numerator, w1.denominator, w2.numerator, w2.denominator
    months, lo, hi = whole(window_months), whole(lowest * 100), whole(highest * 100)
    # hundredths of a percent = 10000 * (w1 * months paid / months + w2 * lo / hi) = num / den
    num = F.lit(10000 * a1 * b2) * whole(F.least(salary_months, window_months)) * hi + F.lit(10000 * a2 * b1) * months * lo
    den = F.lit(b1 * b2) * months * hi
    return (halves_up(whole(total * 100), whole(credits)).cast("decimal(18,2)").alias("average_salary"),
            halves_up(num, den).cast("decimal(5,2)").alias("confidence_percentage"))


def score_accounts(fact: DataFrame, detected: DataFrame, start, end, window_months: int = 12,
                   weights: tuple[str, str] = ("0.5", "0.5"), by: tuple[str, ...] = ACCOUNT) -> DataFrame:
    """Confidence percentage and average salary per account."""
    sums = in_window(detected, start, end).groupBy(*by).agg(F.sum("amount").alias("_s"), F.count(F.lit(1)).alias("_n"))
    scored = fact.select(*by, "salary_months", "min_salary", "max_salary").join(sums, list(by), "inner")
    return scored.select(*by, *exact_scores(F.col("_s"), F.col("_n"), F.col("salary_months"), F.col("min_salary"),
                                            F.col("max_salary"), F.lit(window_months), weights))


MONITOR_CATEGORIES = ["new", "dropped", "raised", "lowered", "unchanged"]


def monitor_scores(credit_score: DataFrame, current_run: int, previous_run: int,
                   cap: int = LIMIT_CAP) -> DataFrame:
    """Accounts new, dropped, raised, lowered or unchanged between two runs, with limit change."""
    def side(run, name):
        return (credit_score.where(F.col("run_seq") == run)
                .select("account_number",
                        F.coalesce(loan_limit("average_salary", cap), F.lit(0).cast("decimal(18,2)"))
                        .alias(name)))

    j = side(current_run, "cur").join(side(previous_run, "prev"), "account_number", "full")
    cur, prev = F.col("cur"), F.col("prev")
    cat = (F.when(prev.isNull(), "new").when(cur.isNull(), "dropped").when(cur > prev, "raised")
           .when(cur < prev, "lowered").otherwise("unchanged"))
    per = j.groupBy(cat.alias("category")).agg(
        F.count(F.lit(1)).alias("accounts"),
        (F.coalesce(F.sum("cur"), F.lit(0)) - F.coalesce(F.sum("prev"), F.lit(0))).alias("limit_change"))
    spark = credit_score.sparkSession
    cats = spark.createDataFrame([(c,) for c in MONITOR_CATEGORIES], "category string")
    return cats.join(per, "category", "left").select(
        "category", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("limit_change", F.lit(0)).cast("decimal(28,2)").alias("limit_change"))


def salary_flag_agreement(loaded_txn: DataFrame, detected: DataFrame) -> DataFrame:
    """Per month: credits tagged and detected, tagged only, detected only, neither, untagged."""
    marks = detected.select("txn_id", F.lit(True).alias("_det"))
    credits = loaded_txn.where(F.col("dr_cr") == "C").select("txn_id", "tran_date", "is_salary")
    c = credits.join(marks, "txn_id", "left")
    det = F.col("_det").isNotNull()
    tag = F.col("is_salary")
    return (c.groupBy(month_start("tran_date").alias("month"))
            .agg(F.count_if((tag == 1) & det).alias("both"),
                 F.count_if((tag == 1) & ~det).alias("tagged_only"),
                 F.count_if((tag == 0) & det).alias("detected_only"),
                 F.count_if((tag == 0) & ~det).alias("neither"),
                 F.count_if(tag.isNull()).alias("tag_null")))
