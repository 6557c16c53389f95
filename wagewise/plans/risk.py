"""Default rates learned from small loans, and loan offers within a budget."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_DOWN, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.config import LIMIT_CAP, RunSpec
from wagewise.functions import loan_limit

RATES_SCHEMA = "cp_from decimal(5,2), cp_to decimal(5,2), loans long, losses long, default_rate double"


def loans_with_confidence(small_loans: DataFrame, credit_score: DataFrame, runs: list[RunSpec]) -> DataFrame:
    """(small_loan_id, cp, lost) of every settled loan whose account had a confidence when it was granted."""
    run = F.lit(None).cast("int")
    for r in sorted(runs, key=lambda r: r.run_ts):
        run = F.when(F.col("granted_on") >= F.lit(r.run_ts.date()), r.run_seq).otherwise(run)
    scores = credit_score.select("run_seq", "account_number", F.col("confidence_percentage").alias("cp")).where("cp IS NOT NULL")
    return (small_loans.where(F.col("written_off").isin(0, 1)).withColumn("run_seq", run)
            .join(scores, ["run_seq", "account_number"]).select("small_loan_id", "cp", F.col("written_off").alias("lost")))


def pool(groups: Sequence[tuple[Decimal, int, int]]) -> list[tuple[Decimal, Decimal, int, int]]:
    """Ranges (from, to, loans, losses) whose loss rates fall, from (confidence, loans, losses) in ascending order.

    Neighbours whose rates don't fall are pooled. That gives the falling rates
    with the least squared error.
    """
    pools: list[tuple[Decimal, Decimal, int, int]] = []
    for cp, loans, losses in groups:
        pools.append((cp, cp, loans, losses))
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] <= pools[-1][3] * pools[-2][2]:
            (low, _, a, b), (_, high, c, d) = pools[-2:]
            pools[-2:] = [(low, high, a + c, b + d)]
    return pools


def rate_at(pools: Sequence[tuple[Decimal, Decimal, int, int]], cp: Decimal) -> float | None:
    """Loss rate at a confidence: between two ranges that of the lower one, below all that of the lowest."""
    below = [p for p in pools if p[0] <= cp] or pools[:1]
    return below[-1][3] / below[-1][2] if below else None


def default_probability(loans: DataFrame, folds: int = 5) -> tuple[DataFrame, dict]:
    """Loss rate by confidence, and the error that such a fit has on loans kept out of it.

    Loans are counted for each confidence, of which DECIMAL(5,2) allows no
    more than a table of this size: that is all the driver sees. One loan in
    ``folds`` is kept out for the error.
    """
    spark = loans.sparkSession
    kept_out = F.pmod(F.xxhash64("small_loan_id"), F.lit(folds)) == 0
    counted = (loans.groupBy("cp").agg(F.count(F.lit(1)).alias("n"), F.sum("lost").alias("lost"),
                                       F.count_if(kept_out).alias("test_n"), F.sum(F.when(kept_out, F.col("lost")).otherwise(0)).alias("test_lost"))
               .orderBy("cp").collect())
    pools = pool([(r.cp, r.n, r.lost) for r in counted])
    trial = pool([(r.cp, r.n - r.test_n, r.lost - r.test_lost) for r in counted if r.n > r.test_n])
    overall = sum(p[3] for p in trial) / max(1, sum(p[2] for p in trial))
    tests = [r for r in counted if r.test_n]
    error = lambda rate: sum(r.test_lost * (1 - rate(r.cp)) ** 2 + (r.test_n - r.test_lost) * rate(r.cp) ** 2 for r in tests)
    n = sum(r.test_n for r in tests)
    report = {"loans": sum(r.n for r in counted), "held_out_loans": n,
              "held_out_squared_error": error(lambda cp: rate_at(trial, cp)) / n if n and trial else None,
              "held_out_squared_error_of_one_rate": error(lambda cp: overall) / n if n and trial else None}
    return spark.createDataFrame([(a, b, n, lost, lost / n) for a, b, n, lost in pools], RATES_SCHEMA), report


# --- offers within a budget -----------------------------------------------------------

def marginal_account(rows: DataFrame, budget: Decimal, ways: int = 1000) -> tuple[int, Decimal]:
    """The first account, by number, whose limit no longer fits ``budget``, and what is left for it.

    Rows (account_number, loan_limit) are never sorted: each pass sums the limits of up to ``ways`` equal
    ranges of account numbers and goes on in the range where the budget ends.
    """
    low, high = rows.agg(F.min("account_number"), F.max("account_number")).first()
    while True:
        width = -(-(high - low + 1) // ways)
        inside = rows.where(F.col("account_number").between(low, high))
        sums = (inside.groupBy(F.expr(f"(account_number - {low}) div {width}").alias("range"))
                .agg(F.sum("loan_limit").alias("total")).orderBy("range").collect())
        for part in sums:
            if part.total > budget:
                break
            budget -= part.total
        low = low + part.range * width
        high = min(high, low + width - 1)
        if low == high:
            return low, budget


def lending_plan(scores: DataFrame, rates: DataFrame, share: str = "0.4", cap: int = LIMIT_CAP) -> DataFrame:
    """Loan offers for ``share`` of all limits together, surest borrowers first, each with its expected loss.

    ``scores`` holds one run. The account at which the budget ends is searched
    for, first among the sums for each confidence, then among accounts of that
    confidence; every other account's offer follows from its place before or
    after it.
    """
    spark = scores.sparkSession
    offers = (scores.where("confidence_percentage IS NOT NULL AND average_salary > 0")
              .select("account_number", "confidence_percentage", loan_limit("average_salary", cap).cast("decimal(18,2)").alias("loan_limit")))
    sums = offers.groupBy("confidence_percentage").agg(F.sum("loan_limit").alias("total")).orderBy(F.desc("confidence_percentage")).collect()
    left = (sum((s.total for s in sums), Decimal(0)) * Decimal(share)).quantize(Decimal("0.01"), ROUND_DOWN)
    last = None
    for s in sums:
        if s.total > left:
            last = s.confidence_percentage
            break
        left -= s.total
    cp = F.col("confidence_percentage")
    offer = F.col("loan_limit")
    if last is not None:
        account, left = marginal_account(offers.where(cp == F.lit(last)), left)
        number = F.col("account_number")
        offer = (F.when((cp > F.lit(last)) | ((cp == F.lit(last)) & (number < account)), F.col("loan_limit"))
                 .when((cp == F.lit(last)) & (number == account), F.lit(left)).otherwise(0).cast("decimal(18,2)"))
    pools = [(r.cp_from, r.cp_to, r.loans, r.losses) for r in rates.orderBy("cp_from").collect()]
    by_cp = spark.createDataFrame([(s.confidence_percentage, rate_at(pools, s.confidence_percentage)) for s in sums],
                                  "confidence_percentage decimal(5,2), rate double")
    return (offers.withColumn("offer", offer).where("offer > 0").join(F.broadcast(by_cp), "confidence_percentage")
            .select("account_number", "confidence_percentage", "loan_limit", "offer",
                    (F.col("offer").cast("double") * F.col("rate")).alias("expected_loss")))
