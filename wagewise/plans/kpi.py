"""Portfolio KPI report, its per-run log and the three-run KPI history.

The report stacks 23 metrics as (description, label, value) text rows. Each
source table is scanned once per report: raw tables through one per-account
aggregation (distinct counts become group counts, pre-combined on the map
side, so the payroll pool account's rows never pile onto one task) and the
stage tables through one conditional aggregation per table. Many runs share
the same scans: window counts become one conditional count per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagewise.config import CP_THRESHOLDS, KPI_DEPTH, LIMIT_CAP, RunSpec
from wagewise.functions import count_text, loan_limit, money_text, ts_text
from wagewise.operators.history import SlotGroup, shift_and_set
from wagewise.operators.windowing import window_predicate

# Metric descriptions in report order.
RUN_DATE = "run_date"
DATE_RANGE = "analysis_date_range"
METRICS = [
    RUN_DATE, "accounts_in_master", "accounts_in_transactions", "accounts_in_balances",
    "customers_with_loan", "active_accounts", "salary_accounts", "salary_accounts_with_loan",
    DATE_RANGE, "transactions_in_window", "balances_in_window", "eligible_for_analysis",
    "eligible_by_product", "eligible_for_loan",
    *[f"eligible_for_loan_cp_gt_{t}" for t in CP_THRESHOLDS],
    "max_disbursement", *[f"max_disbursement_cp_gt_{t}" for t in CP_THRESHOLDS],
]

RUNS_SCHEMA = T.StructType([
    T.StructField("run_seq", T.IntegerType(), False),
    T.StructField("run_ts", T.TimestampNTZType(), True),
    T.StructField("start", T.DateType(), True),
    T.StructField("end", T.DateType(), True),
])

def runs_frame(spark: SparkSession, runs: list[RunSpec]) -> DataFrame:
    """The run calendar as a small DataFrame (one row per run)."""
    return spark.createDataFrame([(r.run_seq, r.run_ts, r.start, r.end) for r in runs], RUNS_SCHEMA)


def _explode_runs(df: DataFrame, runs: list[RunSpec]) -> DataFrame:
    """Tag run-independent rows with every run_seq (a fan-out by the run list)."""
    return df.withColumn("run_seq", F.explode(F.array(*[F.lit(r.run_seq) for r in runs])))


def _long(df: DataFrame, metrics: list[str]) -> DataFrame:
    """Unpivot metric columns (already text) into (run_seq, description, label, value)."""
    return (df.unpivot(["run_seq"], metrics, "description", "value")
            .select("run_seq", "description", F.lit(None).cast("string").alias("label"), "value"))


def raw_metrics(account_master: DataFrame, txn_base: DataFrame, balance_summary: DataFrame,
                loan_facts: DataFrame, runs: list[RunSpec]) -> DataFrame:
    """Raw-table metrics, identical in every run except the windowed counts.

    Four aggregations, each ending in one row:

    * accounts: account_master reduced per account (active? owner has a
      loan?), then counted;
    * transactions: txn_base reduced per account (salary credit? rows in
      each run's window?), joined to the per-account flags and counted, so
      distinct counts, the salary-with-loan count and the window counts
      share one scan and one shuffle;
    * balances: the same per-account reduction for balance_summary;
    * loan customers: distinct non-NULL customer codes.

    Every per-account reduction combines rows on the map side first, so the
    payroll pool account's many rows never gather on one task.
    """
    loan_customers = (loan_facts.where(F.col("customer_code").isNotNull())
                      .select("customer_code").distinct())
    accounts = (account_master.select("account_number", "customer_code", "active_flag")
                .join(loan_customers.withColumn("_loan", F.lit(True)), "customer_code", "left")
                .groupBy("account_number")
                .agg(F.max(F.col("active_flag") == 1).alias("active"),
                     F.max("_loan").alias("loan_customer")))
    win_cols = {r.run_seq: f"_w{i}" for i, r in enumerate(runs)}

    def per_account(df: DataFrame, extra: list) -> DataFrame:
        return df.groupBy("account_number").agg(
            *extra,
            *[F.count_if(window_predicate("tran_date", r.start, r.end)).alias(win_cols[r.run_seq])
              for r in runs])

    def window_sums():
        return [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in win_cols.values()]

    txn = (per_account(txn_base, [F.max(F.col("is_salary") == 1).alias("salary")])
           .join(accounts.select("account_number", "loan_customer"), "account_number", "left")
           .agg(F.count("account_number").alias("accounts_in_transactions"),
                F.count_if(F.col("account_number").isNotNull() & F.col("salary") & F.col("loan_customer"))
                .alias("salary_accounts_with_loan"),
                *window_sums()))
    bal = (per_account(balance_summary, [])
           .agg(F.count("account_number").alias("accounts_in_balances"), *window_sums()))
    acct = accounts.agg(F.count("account_number").alias("accounts_in_master"),
                        F.count_if(F.col("active")).alias("active_accounts"))
    loans = loan_customers.agg(F.count(F.lit(1)).alias("customers_with_loan"))

    all_runs = F.array(*[F.lit(r.run_seq) for r in runs])

    def rows(df: DataFrame, names: list[str], windowed: str | None) -> DataFrame:
        """One aggregate row -> (run_seq, description, label, value) rows for every run.

        Run-independent metrics carry every run_seq, windowed ones their own;
        a single explode keeps the aggregate a single branch of the plan.
        """
        items = [F.struct(all_runs.alias("runs"), F.lit(n).alias("description"),
                          F.col(n).cast("bigint").alias("n")) for n in names]
        if windowed:
            items += [F.struct(F.array(F.lit(k)).alias("runs"), F.lit(windowed).alias("description"),
                               F.col(c).cast("bigint").alias("n")) for k, c in win_cols.items()]
        return (df.select(F.explode(F.array(*items)).alias("m"))
                .select(F.explode("m.runs").alias("run_seq"), "m.description", "m.n")
                .select("run_seq", "description", F.lit(None).cast("string").alias("label"),
                        count_text("n").alias("value")))

    return (rows(acct, ["accounts_in_master", "active_accounts"], None)
            .unionByName(rows(txn, ["accounts_in_transactions", "salary_accounts_with_loan"],
                              "transactions_in_window"))
            .unionByName(rows(bal, ["accounts_in_balances"], "balances_in_window"))
            .unionByName(rows(loans, ["customers_with_loan"], None)))


def stage_metrics(spark: SparkSession, salary_metrics: DataFrame, score_fact: DataFrame,
                  credit_score: DataFrame, runs: list[RunSpec], cap: int = LIMIT_CAP,
                  thresholds: tuple[int, ...] = CP_THRESHOLDS) -> DataFrame:
    """Per-run counts and sums over the stage tables, one scan each.

    A run without rows reports counts of 0 and NULL sums.
    """
    seqs = [r.run_seq for r in runs]
    cal = runs_frame(spark, runs).select("run_seq")
    sm = (salary_metrics.where(F.col("run_seq").isin(seqs)).groupBy("run_seq")
          .agg(F.count(F.lit(1)).alias("salary_accounts")))
    sf = (score_fact.where(F.col("run_seq").isin(seqs)).groupBy("run_seq")
          .agg(F.count(F.lit(1)).alias("eligible_for_analysis")))
    cs = disbursement_aggregates(credit_score.where(F.col("run_seq").isin(seqs)), cap, thresholds)
    wide = cal.join(sm, "run_seq", "left").join(sf, "run_seq", "left").join(cs, "run_seq", "left")
    count_cols = ["salary_accounts", "eligible_for_analysis", "eligible_for_loan",
                  *[f"eligible_for_loan_cp_gt_{t}" for t in thresholds]]
    sum_cols = ["max_disbursement", *[f"max_disbursement_cp_gt_{t}" for t in thresholds]]
    wide = wide.select(
        "run_seq",
        *[count_text(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in count_cols],
        *[money_text(c).alias(c) for c in sum_cols])
    by_product = (score_fact.where(F.col("run_seq").isin(seqs)).groupBy("run_seq", "product")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .select("run_seq", F.lit("eligible_by_product").alias("description"),
                          F.col("product").alias("label"), count_text("n").alias("value")))
    return _long(wide, count_cols + sum_cols).unionByName(by_product)


def disbursement_aggregates(credit_score: DataFrame, cap: int = LIMIT_CAP,
                            thresholds: tuple[int, ...] = CP_THRESHOLDS) -> DataFrame:
    """Per run: scored rows, rows above each threshold and sums of loan limits.

    One conditional aggregation replaces a filtered scan per threshold. A
    sum over no non-NULL limit is NULL.
    """
    cp = F.col("confidence_percentage")
    lim = loan_limit("average_salary", cap)
    return credit_score.groupBy("run_seq").agg(
        F.count(F.lit(1)).alias("eligible_for_loan"),
        *[F.count_if(cp > t).alias(f"eligible_for_loan_cp_gt_{t}") for t in thresholds],
        F.sum(lim).alias("max_disbursement"),
        *[F.sum(F.when(cp > t, lim)).alias(f"max_disbursement_cp_gt_{t}") for t in thresholds])


def calendar_metrics(spark: SparkSession, runs: list[RunSpec]) -> DataFrame:
    """run_date and analysis_date_range rows of each run."""
    cal = runs_frame(spark, runs)
    return (cal.select("run_seq", ts_text("run_ts").alias(RUN_DATE),
                       F.concat(F.col("start").cast("string"), F.lit("-to-"),
                                F.col("end").cast("string")).alias(DATE_RANGE))
            .transform(lambda df: _long(df, [RUN_DATE, DATE_RANGE])))


def kpi_log(spark: SparkSession, tables, runs: list[RunSpec], cap: int = LIMIT_CAP,
            thresholds: tuple[int, ...] = CP_THRESHOLDS) -> DataFrame:
    """The KPI report of every run in ``runs``, tagged with run_seq.

    ``tables`` exposes account_master, txn_base, balance_summary, loan_facts,
    salary_metrics, score_fact and credit_score as DataFrames.
    """
    raw = raw_metrics(tables.account_master, tables.txn_base, tables.balance_summary,
                      tables.loan_facts, runs)
    stage = stage_metrics(spark, tables.salary_metrics, tables.score_fact, tables.credit_score,
                          runs, cap, thresholds)
    return calendar_metrics(spark, runs).unionByName(raw).unionByName(stage)


def kpi_report(spark: SparkSession, tables, run: RunSpec, cap: int = LIMIT_CAP,
               thresholds: tuple[int, ...] = CP_THRESHOLDS) -> DataFrame:
    """The 23-metric KPI report of one run as (description, label, value)."""
    return kpi_log(spark, tables, [run], cap, thresholds).drop("run_seq")


def write_kpi_current(report: DataFrame, path: str) -> None:
    """Overwrite the current KPI table with this run's report.

    The report holds one row per metric and product label, whatever the
    data size, so it is written as a single file.
    """
    report.coalesce(1).write.mode("overwrite").parquet(path)


# --- history --------------------------------------------------------------

KPI_SLOTS = ("this_run", "last1_run", "last2_run")
KPI_HISTORY_SCHEMA = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("label", T.StringType()),
    *[T.StructField(s, T.StringType()) for s in KPI_SLOTS],
    T.StructField("diff_this_last1", T.DecimalType(29, 2)),
    T.StructField("diff_last1_last2", T.DecimalType(29, 2)),
])


def _difference(newer: str, older: str):
    d = F.col("description")
    num = (F.expr(f"try_cast({newer} AS decimal(28,2))") - F.expr(f"try_cast({older} AS decimal(28,2))"))
    days = F.datediff(F.expr(f"try_cast({newer} AS date)"), F.expr(f"try_cast({older} AS date)"))
    return (F.when(d == RUN_DATE, days.cast("decimal(29,2)"))
            .when(d == DATE_RANGE, F.lit(None).cast("decimal(29,2)"))
            .otherwise(num.cast("decimal(29,2)")))


def roll_kpi_history(history: DataFrame, report: DataFrame, depth: int = KPI_DEPTH) -> DataFrame:
    """Apply one run's report to the KPI history.

    Rows are keyed by (description, label) with NULL labels matching only
    NULL. Slots shift one run older, matched metrics take the new value,
    new metrics are inserted, rows with all slots NULL are evicted, and the
    run-over-run differences are recomputed.
    """
    if depth != len(KPI_SLOTS):
        raise ValueError("the KPI history keeps three runs")
    rolled = shift_and_set(history.select("description", "label", *KPI_SLOTS), report,
                           ["description", "label"], [SlotGroup(KPI_SLOTS, F.col("c.value"))],
                           null_safe_keys=("label",))
    return rolled.select("description", "label", *KPI_SLOTS,
                         _difference("this_run", "last1_run").alias("diff_this_last1"),
                         _difference("last1_run", "last2_run").alias("diff_last1_last2"))


def empty_kpi_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], KPI_HISTORY_SCHEMA)


def kpi_history_versions(log: DataFrame, runs: list[RunSpec], depth: int = KPI_DEPTH) -> DataFrame:
    """Every KPI history version in one pass, tagged with run_seq.

    A metric value of run index i fans out to versions i .. i+depth-1 at
    slot (version - i); one aggregation per (metric, version) pivots the
    slots. A row exists when any slot is non-NULL, which is exactly when
    the run-by-run fold keeps it: an evicted row had only NULL slots, so
    re-inserting it later loses nothing.
    """
    if depth != len(KPI_SLOTS):
        raise ValueError("the KPI history keeps three runs")
    idx_of = F.create_map(*[x for i, r in enumerate(runs) for x in (F.lit(r.run_seq), F.lit(i))])
    seq_of = F.array(*[F.lit(r.run_seq) for r in runs])
    fanned = (log.where(F.col("run_seq").isin([r.run_seq for r in runs]))
              .select("description", "label", "value", idx_of[F.col("run_seq")].alias("idx"))
              .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))))
              .withColumn("v", F.col("idx") + F.col("slot"))
              .where(F.col("v") <= len(runs) - 1))
    slots = (fanned.groupBy("description", "label", "v")
             .agg(*[F.max(F.when(F.col("slot") == s, F.col("value"))).alias(KPI_SLOTS[s]) for s in range(depth)]))
    return (slots.dropna(how="all", subset=list(KPI_SLOTS))
            .select(seq_of[F.col("v")].alias("run_seq"), "description", "label", *KPI_SLOTS,
                    _difference("this_run", "last1_run").alias("diff_this_last1"),
                    _difference("last1_run", "last2_run").alias("diff_last1_last2")))


def _kpi_history_root(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/kpi_history"


def fold_kpi_history(spark: SparkSession, log: DataFrame, runs: list[RunSpec], state_dir: str) -> DataFrame:
    """Apply ``runs`` in order, one immutable history version per run, and return the last one.

    Each run rolls the latest complete version below it, so many runs in one
    call and one call per run give the same versions. A run whose version is
    complete is skipped: a retry or a repeated run changes nothing.
    """
    from wagewise.operators.versions import complete_versions, latest_version, version_path

    root = _kpi_history_root(state_dir)
    done = set(complete_versions(spark, root))
    pending = [r for r in runs if r.run_seq not in done]
    if pending:
        # Materialise the per-run reports once; each fold step then reads a
        # small table instead of recomputing every report from the raw tables.
        log_path = f"{state_dir.rstrip('/')}/kpi_log"
        log.where(F.col("run_seq").isin([r.run_seq for r in pending])).write.mode("overwrite").parquet(log_path)
        log = spark.read.parquet(log_path)
    for run in pending:
        before = latest_version(spark, root, below=run.run_seq)
        base = spark.read.parquet(version_path(root, before)) if before is not None else empty_kpi_history(spark)
        report = log.where(F.col("run_seq") == run.run_seq).select("description", "label", "value")
        roll_kpi_history(base, report).write.mode("overwrite").parquet(version_path(root, run.run_seq))
    return spark.read.parquet(version_path(root, runs[-1].run_seq)) if runs else empty_kpi_history(spark)


def backfill_kpi_history(spark: SparkSession, log: DataFrame, runs: list[RunSpec], state_dir: str) -> DataFrame:
    """Build a history that has no versions yet in one job and return the last version.

    Gives the versions that ``fold_kpi_history`` gives run by run.
    """
    from wagewise.operators.versions import version_path, write_backfill

    root = _kpi_history_root(state_dir)
    write_backfill(kpi_history_versions(log, runs), root)
    return spark.read.parquet(version_path(root, runs[-1].run_seq))
