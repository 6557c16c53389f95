"""Portfolio analytics over the raw and stage tables.

Every query here is a declarative DataFrame plan: filters and projections
reach the Parquet scan, aggregations combine on the map side before their
shuffle, and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.config import CP_THRESHOLDS, LIMIT_CAP
from wagewise.functions import loan_limit


def disbursement_by_threshold(credit_score: DataFrame, cap: int = LIMIT_CAP,
                              thresholds: tuple[int, ...] = CP_THRESHOLDS) -> DataFrame:
    """Per run: scored rows, rows above each threshold and sums of loan limits."""
    cp = F.col("confidence_percentage")
    lim = loan_limit("average_salary", cap)
    return credit_score.groupBy("run_seq").agg(
        F.count(F.lit(1)).alias("scored"),
        *[F.count_if(cp > t).alias(f"cp_gt_{t}") for t in thresholds],
        F.sum(lim).alias("disbursement"),
        *[F.sum(F.when(cp > t, lim)).alias(f"disbursement_gt_{t}") for t in thresholds])


def eligible_by_product(score_fact: DataFrame) -> DataFrame:
    """Rows of score_fact per (run_seq, product), product exactly as stored."""
    return score_fact.groupBy("run_seq", "product").agg(F.count(F.lit(1)).alias("eligible"))


def _band(cp):
    """Confidence band of a score; NULL scores have their own band."""
    return (F.when(cp.isNull(), F.lit("null")).when(cp <= 20, F.lit("le20"))
            .when(cp <= 30, F.lit("20_30")).when(cp <= 40, F.lit("30_40"))
            .when(cp <= 50, F.lit("40_50")).otherwise(F.lit("gt50")))


def monthly_activity_counts(txn_base: DataFrame, balance_summary: DataFrame) -> DataFrame:
    """Per month of value date: transaction rows, accounts, credit/debit sums, balance rows."""
    from wagewise.functions import direction, month_start

    d = direction("dr_cr")
    txn = (txn_base.where(F.col("tran_date").isNotNull())
           .groupBy(month_start("tran_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("txn_rows"),
                F.count_distinct("account_number").alias("accounts"),
                F.sum(F.when(d == "C", F.col("amount"))).alias("credit_amount"),
                F.sum(F.when(d == "D", F.col("amount"))).alias("debit_amount")))
    bal = (balance_summary.where(F.col("tran_date").isNotNull())
           .groupBy(month_start("tran_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("balance_rows")))
    return (txn.join(bal, "month", "full")
            .select("month",
                    F.coalesce("txn_rows", F.lit(0)).cast("bigint").alias("txn_rows"),
                    F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
                    "credit_amount", "debit_amount",
                    F.coalesce("balance_rows", F.lit(0)).cast("bigint").alias("balance_rows")))


def customer_exposure(account_master: DataFrame, loan_facts: DataFrame) -> DataFrame:
    """Per customer: accounts, active accounts, loans and loan amounts.

    Accounts are first reduced to one row per (customer, account), so the
    distinct counts need no second distinct pass.
    """
    accounts = (account_master.where(F.col("customer_code").isNotNull())
                .groupBy("customer_code", "account_number")
                .agg(F.max(F.col("active_flag") == 1).alias("active"))
                .groupBy("customer_code")
                .agg(F.count("account_number").alias("accounts"),
                     F.count_if(F.col("active")).alias("active_accounts")))
    loans = (loan_facts.distinct().where(F.col("customer_code").isNotNull())
             .groupBy("customer_code")
             .agg(F.count_distinct("loan_id").alias("loans"),
                  F.sum("sanctioned_amount").alias("sanctioned"),
                  F.sum("outstanding_amount").alias("outstanding")))
    return (accounts.join(loans, "customer_code", "full")
            .select("customer_code",
                    F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
                    F.coalesce("active_accounts", F.lit(0)).cast("bigint").alias("active_accounts"),
                    F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
                    "sanctioned", "outstanding"))


def account_score_trend(credit_score: DataFrame) -> DataFrame:
    """Per scored account: runs present, first/last run, confidence range, mean and latest."""
    cp = F.col("confidence_percentage")
    return (credit_score.groupBy("account_number")
            .agg(F.count(F.lit(1)).alias("runs_scored"),
                 F.min("run_seq").alias("first_run"), F.max("run_seq").alias("last_run"),
                 F.count(cp).alias("cp_runs"), F.min(cp).alias("min_cp"), F.max(cp).alias("max_cp"),
                 F.avg(cp.cast("double")).alias("mean_cp"),
                 F.max(F.struct("run_seq", cp.alias("cp"))).alias("_latest"))
            .select("account_number", "runs_scored", "first_run", "last_run", "cp_runs",
                    "min_cp", "max_cp", "mean_cp", F.col("_latest.cp").alias("latest_cp")))


def band_migration(rows: DataFrame, band, run_seqs: list[int]) -> DataFrame:
    """Per run and pair of bands: accounts moving from their band in the previous run.

    ``rows`` holds (run_seq, account_number, ...) with at most one row per
    account and run; ``band`` names the band of a row. Each row is seen
    twice, as the 'to' side of its run and the 'from' side of the next run;
    one aggregation per (run, account) pairs them and an account missing on
    one side is 'absent'.
    """
    next_of = F.create_map(*[x for a, b in zip(run_seqs, run_seqs[1:]) for x in (F.lit(a), F.lit(b))])
    banded = (rows.where(F.col("run_seq").isin(run_seqs))
              .select("account_number", "run_seq", band.alias("band")))
    to_side = banded.select("account_number", "run_seq", F.lit(None).cast("string").alias("from_band"),
                            F.col("band").alias("to_band"))
    from_side = banded.select("account_number", next_of[F.col("run_seq")].alias("run_seq"),
                              F.col("band").alias("from_band"), F.lit(None).cast("string").alias("to_band"))
    both = to_side.unionByName(from_side).where(F.col("run_seq").isin(run_seqs[1:]))
    pairs = (both.groupBy("run_seq", "account_number")
             .agg(F.coalesce(F.max("from_band"), F.lit("absent")).alias("from_band"),
                  F.coalesce(F.max("to_band"), F.lit("absent")).alias("to_band")))
    return pairs.groupBy("run_seq", "from_band", "to_band").agg(F.count(F.lit(1)).alias("accounts"))


def score_band_migration(credit_score: DataFrame, run_seqs: list[int]) -> DataFrame:
    """How accounts move between confidence bands from one run to the next."""
    return band_migration(credit_score, _band(F.col("confidence_percentage")), run_seqs)


def segment_migration(score_fact: DataFrame, run_seqs: list[int],
                      bounds: tuple[float, float, float] = (25000, 50000, 100000)) -> DataFrame:
    """How eligible accounts move between salary segments (A to D) from one run to the next."""
    s = F.col("avg_salary")
    b1, b2, b3 = bounds
    seg = F.when(s < b1, "A").when(s < b2, "B").when(s < b3, "C").when(s.isNotNull(), "D").otherwise("null")
    return band_migration(score_fact, seg, run_seqs)


def balance_window_stats(balances: DataFrame, start, end) -> DataFrame:
    """Per account over loaded balances in [start, end]: readings, mean, range, latest."""
    from wagewise.operators.windowing import in_window

    return (in_window(balances, start, end)
            .groupBy("account_number")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(F.col("balance").cast("double")).alias("avg_balance"),
                 F.min("balance").alias("min_balance"), F.max("balance").alias("max_balance"),
                 F.max(F.struct("tran_date", "balance")).alias("_last"))
            .select("account_number", "readings", "avg_balance", "min_balance", "max_balance",
                    F.col("_last.tran_date").alias("last_date"),
                    F.col("_last.balance").alias("last_balance")))


def salary_income_monthly(loaded_txn: DataFrame) -> DataFrame:
    """Per account and month: payroll credits tagged by the core system."""
    from wagewise.functions import month_start

    return (loaded_txn.where((F.col("dr_cr") == "C") & (F.col("is_salary") == 1))
            .groupBy("account_number", month_start("tran_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("salary_credits"),
                 F.sum("amount").alias("salary_amount"),
                 F.max("tran_date").alias("last_salary_date")))


def top_accounts_by_volume(txn_base: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` accounts with the most transaction rows, ranked without gaps.

    The per-account aggregation combines on the map side; the top-n is a
    per-partition top-n merged on one task, so only n rows leave each task.
    """
    from pyspark.sql import Window

    order = [F.col("txn_rows").desc(), F.col("account_number").asc()]
    top = (txn_base.where(F.col("account_number").isNotNull())
           .groupBy("account_number")
           .agg(F.count(F.lit(1)).alias("txn_rows"), F.sum("amount").alias("total_amount"))
           .orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "account_number", "txn_rows", "total_amount")


def txn_amount_quantiles(txn_base: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of amounts per code and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot group
    is summarised on every task before the shuffle; the rank error is at
    most n / accuracy.
    """
    from wagewise.functions import month_start

    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (txn_base.where(F.col("amount").isNotNull() & F.col("tran_date").isNotNull())
            .groupBy("tran_code", month_start("tran_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("tran_code", "month", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_distinct_accounts_daily(txn_base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per value date: exact rows and a HyperLogLog++ estimate of distinct accounts."""
    return (txn_base.where(F.col("tran_date").isNotNull()).groupBy("tran_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("account_number", rsd).alias("approx_accounts")))


def salary_quantiles_per_run(credit_score: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run: count and approximate quartiles of non-NULL average salaries; a run without any stays."""
    q = F.percentile_approx("average_salary", [0.25, 0.5, 0.75], accuracy)
    return (credit_score.groupBy("run_seq")
            .agg(F.count("average_salary").alias("n"), q.alias("_q"))
            .select("run_seq", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def audit_sample(txn_base: DataFrame, fraction: float = 0.01, seed: int = 20250101) -> DataFrame:
    """Bernoulli sample: every row, repeats included, enters with ``fraction``.

    Each row is drawn independently at the same rate, so every channel
    stratum (NULL included) is sampled at that rate. A row's draw hashes its
    file, its place in the file and the seed, so the same seed over the same
    files gives the same sample however they are split into tasks.
    ``txn_base`` must be read from files.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 53))
    return txn_base.where(draw < int(fraction * (1 << 53)))


def dormant_accounts(current_accounts: DataFrame, txn_base: DataFrame, start, end) -> DataFrame:
    """Active accounts with no transaction dated in [start, end]."""
    tx = (txn_base.where(F.col("account_number").isNotNull()).groupBy("account_number")
          .agg(F.count(F.lit(1)).alias("txn_rows"),
               F.max(F.when(F.col("tran_date") <= F.lit(end), F.col("tran_date"))).alias("last_tran_date"),
               F.count_if(F.col("tran_date").between(F.lit(start), F.lit(end))).alias("_recent")))
    return (current_accounts.where(F.col("active_flag") == 1).select("account_number", "product")
            .join(tx, "account_number", "left")
            .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
            .select("account_number", "product", "last_tran_date",
                    F.coalesce("txn_rows", F.lit(0)).cast("bigint").alias("txn_rows")))


def loan_portfolio_by_status(loan_facts: DataFrame) -> DataFrame:
    """Per normalised (product, status): loans, borrowers and amounts."""
    from wagewise.functions import canonical_text

    return (loan_facts.distinct()
            .groupBy(canonical_text("product").alias("product"), canonical_text("status").alias("status"))
            .agg(F.count_distinct("loan_id").alias("loans"),
                 F.count_distinct("customer_code").alias("borrowers"),
                 F.sum("sanctioned_amount").alias("sanctioned"),
                 F.sum("outstanding_amount").alias("outstanding")))


def account_profile_latest(current_accounts: DataFrame, balances: DataFrame, loan_facts: DataFrame,
                           credit_score: DataFrame, cap: int = LIMIT_CAP) -> DataFrame:
    """One wide row per current account: status, latest balance, owner's loans, latest score."""
    last_bal = (balances.groupBy("account_number")
                .agg(F.max(F.struct("tran_date", "balance")).alias("_b")))
    loans = (loan_facts.where(F.col("customer_code").isNotNull()).groupBy("customer_code")
             .agg(F.count_distinct("loan_id").alias("loans")))
    latest = (credit_score.groupBy("account_number")
              .agg(F.max(F.struct("run_seq", "confidence_percentage", "average_salary")).alias("_s")))
    return (current_accounts.select("account_number", "customer_code", "active_flag", "product")
            .join(last_bal, "account_number", "left")
            .join(loans, "customer_code", "left")
            .join(latest, "account_number", "left")
            .select("account_number", "customer_code", "active_flag", "product",
                    F.col("_b.tran_date").alias("last_balance_date"),
                    F.col("_b.balance").alias("last_balance"),
                    F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
                    F.col("_s.run_seq").alias("latest_run"),
                    F.col("_s.confidence_percentage").alias("latest_cp"),
                    loan_limit(F.col("_s.average_salary"), cap).alias("latest_limit")))


def branch_portfolio(current_accounts: DataFrame, credit_score: DataFrame, run_seq: int,
                     cap: int = LIMIT_CAP) -> DataFrame:
    """Per branch: accounts, active accounts, accounts scored in ``run_seq``, mean cp, limits."""
    scores = (credit_score.where(F.col("run_seq") == run_seq)
              .select("account_number", "confidence_percentage",
                      loan_limit("average_salary", cap).alias("_limit"), F.lit(True).alias("_scored")))
    return (current_accounts.select("account_number", "branch_code", "active_flag")
            .join(scores, "account_number", "left")
            .groupBy("branch_code")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count_if(F.col("active_flag") == 1).alias("active_accounts"),
                 F.count_if(F.col("_scored").isNotNull()).alias("scored"),
                 F.avg(F.col("confidence_percentage").cast("double")).alias("avg_cp"),
                 F.sum("_limit").alias("disbursement")))


def scoring_funnel(salary_metrics: DataFrame, score_fact: DataFrame, credit_score: DataFrame) -> DataFrame:
    """Per run: accounts at each scoring stage and the leaks between stages.

    The three stage tables are stacked with stage markers and reduced once
    per (run, account); leaks are then plain conditional counts.
    """
    def stage(df, sm, sf, cs, hi):
        return df.select("run_seq", "account_number", F.lit(sm).alias("sm"), F.lit(sf).alias("sf"),
                         F.lit(cs).alias("cs"), hi.cast("int").alias("hi"))

    stacked = (stage(salary_metrics, 1, 0, 0, F.lit(False))
               .unionByName(stage(score_fact, 0, 1, 0, F.lit(False)))
               .unionByName(stage(credit_score, 0, 0, 1,
                                  F.coalesce(F.col("confidence_percentage") > 50, F.lit(False)))))
    per = stacked.groupBy("run_seq", "account_number").agg(
        *[F.sum(c).alias(c) for c in ("sm", "sf", "cs", "hi")])
    return per.groupBy("run_seq").agg(
        F.sum("sm").cast("bigint").alias("salary_accounts"),
        F.sum("sf").cast("bigint").alias("eligible"),
        F.sum("cs").cast("bigint").alias("scored"),
        F.sum("hi").cast("bigint").alias("scored_cp_gt_50"),
        F.count_if((F.col("sf") > 0) & (F.col("sm") == 0)).alias("eligible_not_salary"),
        F.count_if((F.col("cs") > 0) & (F.col("sf") == 0)).alias("scored_not_eligible"),
        F.count_if((F.col("sf") > 0) & (F.col("cs") == 0)).alias("eligible_not_scored"))


STATUS_COLUMNS = ["active_flag", "customer_code", "product", "holder_name", "branch_code", "open_date"]


def _status_versions(rows: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    from wagewise.operators.dedup import latest_per_key

    chosen = latest_per_key(rows, ["account_number", "updated_at"], STATUS_COLUMNS)
    w = Window.partitionBy("account_number").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return chosen.select("account_number", F.col("updated_at").alias("valid_from"),
                         nxt.alias("valid_to"), "customer_code", "active_flag", "product",
                         nxt.isNull().alias("is_current"), "holder_name", "branch_code", "open_date")


def merge_status_history(extract: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Merge an account extract into the versioned status history (type-2).

    New versions are added and the previous current version of a touched
    account is closed at the new version's updated_at. Accounts absent from
    the extract keep their rows untouched; only touched accounts are
    re-windowed.
    """
    cols = ["account_number", "updated_at", *STATUS_COLUMNS]
    new_rows = extract.select(*cols)
    if history is None:
        return _status_versions(new_rows)
    touched = new_rows.select("account_number").distinct()
    keep = history.join(touched, "account_number", "left_anti")
    old = (history.join(touched, "account_number", "left_semi")
           .select("account_number", F.col("valid_from").alias("updated_at"), *STATUS_COLUMNS))
    return keep.unionByName(_status_versions(new_rows.unionByName(old)))


STATUS_HISTORY_COLUMNS = ["account_number", "valid_from", "valid_to", "customer_code", "active_flag",
                          "product", "is_current"]
