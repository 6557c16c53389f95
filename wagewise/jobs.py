"""Ready-to-run jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the batch's
tables (one ``<name>.parquet`` each) and returns the job's result as a
DataFrame. Jobs that keep state or write files do so below a fresh folder
inside the session's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.config import monthly_run, monthly_runs
from wagewise.plans import (analytics, cohorts, corrections, kpi, loading, outcomes, payroll, people, publishing, quality,
                            reconciliation, reports, rescoring, risk, salary_model, scoring, scoring_run)
from wagewise.plans import score_history as sh
from wagewise.session import job_dir, session_for
from wagewise.sources import fs
from wagewise.sources.tables import Tables

# The batch's schedule: twelve monthly runs of 2024; run 12 is the latest.
LATEST_RUN = 12
# Activity span of the extracts; value dates outside it are invalid.
SPAN = loading.TXN_SPAN
# "The last six months of the data" for dormancy.
RECENT = (dt.date(2024, 7, 1), dt.date(2024, 12, 31))
# The published run whose scores are replaced.
CORRECTED_RUN = 9
# A salary counts as stopped without a credit from this date on.
SALARY_SINCE = dt.date(2024, 11, 1)
# Received salaries are known from here on; before, only what employers ordered.
INCOME_SINCE = dt.date(2022, 1, 1)


def _runs():
    return monthly_runs(LATEST_RUN)


def _window():
    run = monthly_run(LATEST_RUN)
    return run.start, run.end


def _loaded_txn(t: Tables) -> DataFrame:
    return loading.load_transactions(t.txn_base)[0]


def _current_accounts(t: Tables) -> DataFrame:
    return loading.load_accounts(t.account_master)


def _loaded_balances(t: Tables) -> DataFrame:
    return loading.load_balances(t.balance_summary)[0]


def _write_result(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a result table below the shared folder and return it read back."""
    path = f"{job_dir(spark, name)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _sized(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Let ``job`` run with shuffles that suit the number of transactions; its result is stored and read by the caller's session."""
    @wraps(job)
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        session = session_for(spark, Tables(spark, base_dir).txn_base.count())
        path = f"{job_dir(spark, job.__name__)}/result"
        job(session, base_dir).write.parquet(path)
        return spark.read.parquet(path)
    return run


# --- KPI ----------------------------------------------------------------------

def kpi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI report of the latest run, also written as the current KPI table."""
    t = Tables(spark, base_dir)
    path = f"{job_dir(spark, 'kpi_report')}/kpi_current"
    kpi.write_kpi_current(kpi.kpi_report(spark, t, monthly_run(LATEST_RUN)), path)
    return spark.read.parquet(path)


def kpi_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI report of every run as one run-tagged table."""
    return kpi.kpi_log(spark, Tables(spark, base_dir), _runs())


def kpi_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-run KPI history after folding runs 1 to 12."""
    runs = _runs()
    log = kpi.kpi_log(spark, Tables(spark, base_dir), runs)
    return kpi.backfill_kpi_history(spark, log, runs, job_dir(spark, "kpi_history"))


def kpi_history_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of the three-run KPI history, one per run, stored by run_seq."""
    runs = _runs()
    path = f"{job_dir(spark, 'kpi_history_versions')}/versions"
    versions = kpi.kpi_history_versions(kpi.kpi_log(spark, Tables(spark, base_dir), runs), runs)
    versions.write.mode("overwrite").partitionBy("run_seq").parquet(path)
    return spark.read.parquet(path).select("run_seq", *[f.name for f in kpi.KPI_HISTORY_SCHEMA.fields])


def disbursement_by_threshold_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: scored accounts and lendable amounts above each threshold."""
    from wagewise.plans.analytics import disbursement_by_threshold

    return disbursement_by_threshold(Tables(spark, base_dir).credit_score)


def eligible_by_product_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and product as stored: accounts eligible for analysis."""
    from wagewise.plans.analytics import eligible_by_product

    return eligible_by_product(Tables(spark, base_dir).score_fact)


# --- score history ------------------------------------------------------------

def score_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-run score history after folding runs 1 to 12 one at a time."""
    return sh.backfill_score_history(spark, Tables(spark, base_dir).credit_score, _runs(),
                                 job_dir(spark, "score_history"))


def score_history_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of the score history, backfilled in one pass and stored by run."""
    path = f"{job_dir(spark, 'score_history_versions')}/versions"
    sh.write_history_versions(sh.score_history_versions(Tables(spark, base_dir).credit_score, _runs()), path)
    return spark.read.parquet(path).select("run_seq", *sh.HISTORY_COLUMNS)


def score_history_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: accounts inserted into, rescored in and evicted from the history."""
    runs = _runs()
    return sh.score_history_churn(sh.score_history_versions(Tables(spark, base_dir).credit_score, runs), runs)


# --- loading ------------------------------------------------------------------

def load_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated, validated transactions, stored by month; quarantine beside them."""
    loaded, _ = loading.write_transactions(Tables(spark, base_dir).txn_base, job_dir(spark, "load_transactions"))
    return loading.read_loaded_transactions(spark, loaded)


def load_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state account table merged from the extract."""
    path = loading.write_accounts(spark, Tables(spark, base_dir).account_master, job_dir(spark, "load_accounts"))
    return spark.read.parquet(path).select(*loading.ACCOUNT_COLUMNS)


def load_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """One balance per account and date, stored by month; NULL/conflicting readings quarantined."""
    loaded, _ = loading.write_balances(Tables(spark, base_dir).balance_summary, job_dir(spark, "load_balances"))
    return spark.read.parquet(loaded).select("account_number", "tran_date", "balance")


def load_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan book with normalised text and a known-customer mark."""
    t = Tables(spark, base_dir)
    return spark.read.parquet(loading.write_loans(t.loan_facts, t.account_master, job_dir(spark, "load_loans")))


# --- quality ------------------------------------------------------------------

def profile_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profile of the raw transaction extract, stored as a validation result."""
    return _write_result(spark, quality.profile_columns(Tables(spark, base_dir).txn_base), "profile_transactions")


def validate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule violations of the raw transaction extract, stored as a result table.

    Rules: NULL keys, value date outside the span, invalid direction, non-positive
    amount, repeated txn_id and unknown account.
    """
    t = Tables(spark, base_dir)
    return _write_result(spark, quality.validate_transactions(t.txn_base, t.account_master, SPAN),
                         "validate_transactions")


def validate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule violations of the account master extract, stored as a result table.

    Rules: missing owner, bad flag, missing or non-canonical product, repeated and
    conflicting accounts, opening after the extract date.
    """
    return _write_result(spark, quality.validate_accounts(Tables(spark, base_dir).account_master),
                         "validate_accounts")


def validate_scoring_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: stage containment, value ranges and salary consistency of the stage tables, stored as a result table."""
    t = Tables(spark, base_dir)
    return _write_result(spark, quality.validate_scoring_outputs(t.salary_metrics, t.score_fact, t.credit_score),
                         "validate_scoring_outputs")


def control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly reconciliation of the extract with the loaded table built from it."""
    t = Tables(spark, base_dir)
    loaded, _ = loading.write_transactions(t.txn_base, job_dir(spark, "control_totals_load"))
    target = loading.read_loaded_transactions(spark, loaded)
    return _write_result(spark, quality.control_totals(t.txn_base, target), "control_totals")


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per child reference: rows whose account or customer has no parent in the account master."""
    return quality.orphan_references(Tables(spark, base_dir))


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key found in two or more rows of a raw table, with its distinct versions."""
    return quality.duplicate_key_report(Tables(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per value month: transactions posted more than one and more than thirty days late."""
    return quality.late_arrivals(Tables(spark, base_dir).txn_base)


def product_code_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw product spelling of the account master: canonical form, rows and accounts."""
    return quality.product_code_variants(Tables(spark, base_dir).account_master)


# --- analytics ----------------------------------------------------------------

def monthly_activity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: transaction rows, transacting accounts, credit and debit sums, balance readings."""
    t = Tables(spark, base_dir)
    return analytics.monthly_activity_counts(t.txn_base, t.balance_summary)


def customer_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: accounts, active accounts, loans and loan amounts."""
    t = Tables(spark, base_dir)
    return analytics.customer_exposure(t.account_master, t.loan_facts)


def account_score_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scored account: runs present, first and last run, confidence range, mean and latest value."""
    return analytics.account_score_trend(Tables(spark, base_dir).credit_score)


def score_band_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: accounts moving between confidence bands since the previous run."""
    return analytics.score_band_migration(Tables(spark, base_dir).credit_score, [r.run_seq for r in _runs()])


def segment_migration_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: eligible accounts moving between salary segments since the previous run."""
    return analytics.segment_migration(Tables(spark, base_dir).score_fact, [r.run_seq for r in _runs()])


def balance_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: loaded balance readings in the latest run's window, with mean, range and latest."""
    return analytics.balance_window_stats(_loaded_balances(Tables(spark, base_dir)), *_window())


def salary_income_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and month: payroll credits tagged by the core system."""
    return analytics.salary_income_monthly(_loaded_txn(Tables(spark, base_dir)))


def top_accounts_by_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred accounts with the most transaction rows, with amount totals."""
    return analytics.top_accounts_by_volume(Tables(spark, base_dir).txn_base, 100)


def txn_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per transaction code and month: approximate median and 90th percentile of amounts."""
    return analytics.txn_amount_quantiles(Tables(spark, base_dir).txn_base)


def approx_distinct_accounts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: transaction rows and an approximate count of distinct accounts."""
    return analytics.approx_distinct_accounts_daily(Tables(spark, base_dir).txn_base)


def salary_quantiles_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: approximate quartiles of scored accounts' average salary."""
    return analytics.salary_quantiles_per_run(Tables(spark, base_dir).credit_score)


def audit_sample_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of raw transactions, at the same rate in every channel."""
    return analytics.audit_sample(Tables(spark, base_dir).txn_base, 0.01)


def dormant_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active accounts without any transaction in the last six months of the data."""
    t = Tables(spark, base_dir)
    return analytics.dormant_accounts(_current_accounts(t), t.txn_base, *RECENT)


def loan_portfolio_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised loan product and status: loans, borrowers and amounts."""
    return analytics.loan_portfolio_by_status(Tables(spark, base_dir).loan_facts)


def account_profile_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide current row per account: status, latest balance, owner's loans and latest score."""
    t = Tables(spark, base_dir)
    return analytics.account_profile_latest(_current_accounts(t), _loaded_balances(t), t.loan_facts, t.credit_score)


def branch_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per branch: accounts, active accounts, latest-run scores, mean confidence and loan limits."""
    t = Tables(spark, base_dir)
    return analytics.branch_portfolio(_current_accounts(t), t.credit_score, LATEST_RUN)


def scoring_funnel_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: accounts at each scoring stage and the leaks between stages."""
    t = Tables(spark, base_dir)
    return analytics.scoring_funnel(t.salary_metrics, t.score_fact, t.credit_score)


def account_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned account status history (type 2), stored as a table."""
    hist = analytics.merge_status_history(Tables(spark, base_dir).account_master)
    return _write_result(spark, hist, "account_status_history").select(*analytics.STATUS_HISTORY_COLUMNS)


# --- scoring stages -------------------------------------------------------------

def _detected(spark: SparkSession, t: Tables) -> DataFrame:
    """Detected salary credits, written once for the later stages and read back."""
    return _write_result(spark, scoring.detect_salary(_loaded_txn(t)), "detect_salary")


def detect_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detected salary credits, written for the later scoring stages."""
    return _detected(spark, Tables(spark, base_dir))


def filter_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active accounts with a detected salary credit in the latest run's window."""
    t = Tables(spark, base_dir)
    return scoring.filter_accounts(_current_accounts(t), _detected(spark, t), *_window())


def build_salary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: detected salary months and average, lowest and highest salary in the window."""
    return scoring.build_salary_metrics(_detected(spark, Tables(spark, base_dir)), *_window())


def _score_fact(spark: SparkSession, t: Tables, detected: DataFrame) -> DataFrame:
    start, end = _window()
    eligible = scoring.filter_accounts(_current_accounts(t), detected, start, end)
    metrics = scoring.build_salary_metrics(detected, start, end)
    return scoring.build_score_fact(eligible, metrics, _loaded_balances(t), t.loan_facts, start, end)


def build_score_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring fact of the eligible accounts: salary metrics, product, average balance, has-loan flag."""
    t = Tables(spark, base_dir)
    return _score_fact(spark, t, _detected(spark, t))


def assign_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary band (A to D) of each eligible account."""
    t = Tables(spark, base_dir)
    return scoring.assign_segments(_score_fact(spark, t, _detected(spark, t)))


def score_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the latest run's eligible accounts, written as the run's score table."""
    t = Tables(spark, base_dir)
    detected = _detected(spark, t)
    scores = scoring.score_accounts(_score_fact(spark, t, detected), detected, *_window())
    return _write_result(spark, scores, "score_accounts")


def daily_scoring_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run after the latest one, from raw extracts to published scores; the score history it leaves."""
    state, runs = job_dir(spark, "daily_scoring_run"), _runs()
    t = Tables(spark, base_dir)
    sh.backfill_score_history(spark, t.credit_score, runs, state)
    kpi.backfill_kpi_history(spark, kpi.kpi_log(spark, t, runs), runs, state)
    config = spark.createDataFrame([("yes", 12, None, None)],
                                   "trailing_months string, trailing_months_period int, start_date date, end_date date")
    run = scoring_run.configured_run(config, LATEST_RUN + 1, monthly_run(LATEST_RUN + 1).run_ts)
    scoring_run.scoring_run(spark, base_dir, run, state, timeout_s=0)
    return sh.read_history(spark, state)


def _received_credits(spark: SparkSession, t: Tables) -> DataFrame:
    return _write_result(spark, scoring.received_credits(_loaded_txn(t)), "credits")


def scoring_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every past run scored anew from the raw tables, stored by run."""
    t, root = Tables(spark, base_dir), job_dir(spark, "scoring_backfill")
    detected = _write_result(spark, rescoring.salaries_by_run(scoring.received_credits(_loaded_txn(t)), _runs(), t.txn_base.count()), "salaries")
    scored = rescoring.score_runs(detected, _current_accounts(t), _loaded_balances(t), t.loan_facts, _runs())
    rescoring.write_runs(scored, _runs(), root)
    return rescoring.read_runs(spark, root)


def late_data_score_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: accounts that late and corrected transactions would have scored differently."""
    t = Tables(spark, base_dir)
    return rescoring.late_data_impact(t.txn_base, _current_accounts(t), _runs())


@_sized
def salary_detection_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: how salary detection agrees with the core system's payroll tags, by account."""
    return rescoring.detection_backtest(_received_credits(spark, Tables(spark, base_dir)), _runs())


def republish_corrected_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the published scores of run 9 by newly computed ones; the score history that this leaves."""
    t, runs, state = Tables(spark, base_dir), _runs(), job_dir(spark, "republish_corrected_run")
    sh.backfill_score_history(spark, t.credit_score, runs, state)
    wrong = [monthly_run(CORRECTED_RUN)]
    detected = _write_result(spark, rescoring.salaries_by_run(scoring.received_credits(_loaded_txn(t)), wrong, t.txn_base.count()), "salaries")
    corrected = rescoring.plain_scores(detected, _current_accounts(t), wrong)
    corrections.correct_run(spark, t.credit_score, corrected, runs, CORRECTED_RUN, state)
    return sh.read_history(spark, state)


def loan_outcome_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans and defaults by the confidence that applied when each loan was granted."""
    t = Tables(spark, base_dir)
    return outcomes.loan_outcome_by_score(loading.load_loans(t.loan_facts, t.account_master), _current_accounts(t),
                                          t.credit_score, _runs())


def salary_stop_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borrowers without a salary credit in the data's last two months."""
    t = Tables(spark, base_dir)
    latest = t.credit_score.where(F.col("run_seq") == LATEST_RUN)
    return outcomes.salary_stop_watchlist(_detected(spark, t), _current_accounts(t),
                                          loading.load_loans(t.loan_facts, t.account_master), latest, SALARY_SINCE)


def analysis_window_trial(spark: SparkSession, base_dir: str) -> DataFrame:
    """What scoring would give under every window of 1 to 24 months that ends in 2024."""
    t = Tables(spark, base_dir)
    return rescoring.window_trial(_received_credits(spark, t), _current_accounts(t), _runs())


def score_history_rebuild_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts whose stored score history disagrees with a replay of all published runs."""
    t = Tables(spark, base_dir)
    return sh.check_rebuild(t.credit_score, t.score_history_kept, _runs())


# --- payroll and lending ----------------------------------------------------------

@_sized
def balance_at_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each detected salary with what was left in the account before it."""
    t = Tables(spark, base_dir)
    return payroll.balance_at_salary(_detected(spark, t), _loaded_balances(t))


@_sized
def payroll_employer_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payroll order with the credit that it caused."""
    t = Tables(spark, base_dir)
    credits = _write_result(spark, _loaded_txn(t).where("dr_cr = 'C'").select("txn_id", "account_number", "tran_date", "amount"),
                            "credits")
    return payroll.match_payroll_orders(t.payroll_order, credits)


def salary_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raise and cut in each account's salary since its first payroll order."""
    t = Tables(spark, base_dir)
    income = analytics.salary_income_monthly(_loaded_txn(t))
    return payroll.salary_change_points(payroll.monthly_salaries(t.payroll_order, income, INCOME_SINCE))


def default_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss rate of small loans by confidence, stored with the error on loans kept out of the fit."""
    t, folder = Tables(spark, base_dir), job_dir(spark, "default_probability")
    rates, report = risk.default_probability(risk.loans_with_confidence(t.small_loan, t.credit_score, _runs()))
    rates.write.parquet(f"{folder}/rates")
    fs.write_text(spark, f"{folder}/report.json", json.dumps(report))
    return spark.read.parquet(f"{folder}/rates")


def lending_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan offers of the latest run within 40 % of all limits, with the loss to expect."""
    latest = Tables(spark, base_dir).credit_score.where(F.col("run_seq") == LATEST_RUN)
    return risk.lending_plan(latest, default_probability(spark, base_dir))


def customer_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person behind each customer code and the loans under the person's other codes."""
    t = Tables(spark, base_dir)
    return people.customer_links(t.customer_register, t.loan_facts)


def reconcile_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction by which the extract and the table loaded from it differ, with the reason."""
    t = Tables(spark, base_dir)
    loaded, _ = loading.write_transactions(t.txn_base, job_dir(spark, "reconcile_rows"))
    return reconciliation.reconcile_transactions(t.txn_base, loading.read_loaded_transactions(spark, loaded))


def account_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated accounts active in both of any two months, from one stored sketch a month."""
    folder = f"{job_dir(spark, 'account_retention')}/months"
    cohorts.add_months(Tables(spark, base_dir).txn_base, folder)
    return cohorts.retention(spark, folder)


def salary_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of accounts still receiving their salary after each number of months, per segment."""
    return cohorts.salary_survival(_detected(spark, Tables(spark, base_dir)), SALARY_SINCE)


def monitor_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run-over-run score movement, also exported as the monitoring CSV."""
    from wagewise.sources.sinks import export_csv

    result = scoring.monitor_scores(Tables(spark, base_dir).credit_score, LATEST_RUN, LATEST_RUN - 1)
    stored = _write_result(spark, result, "monitor_scores")
    export_csv(stored, f"{job_dir(spark, 'monitor_scores_export')}/monitor_scores.csv")
    return stored


def salary_flag_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: detected salary credits compared with the core system's payroll tags."""
    t = Tables(spark, base_dir)
    return scoring.salary_flag_agreement(_loaded_txn(t), _detected(spark, t))


@_sized
def learn_salary_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the payroll classifier, save it with held-out metrics, score every credit."""
    t = Tables(spark, base_dir)
    folder = job_dir(spark, "learn_salary_flag")
    features = _write_result(spark, salary_model.credit_features(_loaded_txn(t)), "salary_features")
    model, metrics = salary_model.train_salary_model(features)
    salary_model.save_model(spark, model, metrics, folder)
    return salary_model.score_credits(model, features)


# --- reports --------------------------------------------------------------------

def monitor_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """One CSV extract per catalog row below a fresh folder; one status row each."""
    t = Tables(spark, base_dir)
    return reports.export_monitor_tables(spark, t.monitor_tables, base_dir, job_dir(spark, "monitor_result"))


def distribution_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user group with known exports: recipient addresses and extract paths."""
    t = Tables(spark, base_dir)
    return reports.distribution_manifest(t.report_users, t.user_group, t.group_table, t.monitor_tables)


def report_and_route_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every extract (statuses stored), then build the delivery manifest."""
    t = Tables(spark, base_dir)
    folder = job_dir(spark, "report_and_route_run")
    status = reports.export_monitor_tables(spark, t.monitor_tables, base_dir, f"{folder}/monitor_result")
    status.write.mode("overwrite").parquet(f"{folder}/export_status")
    return reports.distribution_manifest(t.report_users, t.user_group, t.group_table, t.monitor_tables)


def group_routing_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks of the routing tables: missing addresses, unknown members, unrouted groups and exports."""
    t = Tables(spark, base_dir)
    return reports.group_routing_audit(t.report_users, t.user_group, t.group_table, t.monitor_tables)


# --- publishing -------------------------------------------------------------------

def archive_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the latest run's stage tables immutably; one row count per table."""
    layout = publishing.Layout(job_dir(spark, "publishing"))
    return publishing.archive_run(spark, Tables(spark, base_dir), LATEST_RUN, layout)


def publish_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the latest run if released; the app layer's rows (empty when not released)."""
    t = Tables(spark, base_dir)
    layout = publishing.Layout(job_dir(spark, "publishing"))
    run = monthly_run(LATEST_RUN)
    publishing.publish_scores(spark, t, run.run_seq, run.run_ts, layout)
    return publishing.read_layer(spark, layout, "app", "credit_score", t.credit_score.schema)


def backup_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the latest run to the app layer, then back the layer up under its run date."""
    t = Tables(spark, base_dir)
    layout = publishing.Layout(job_dir(spark, "publishing"))
    run = monthly_run(LATEST_RUN)
    publishing.publish_run(spark, t, run.run_seq, run.run_ts, layout)
    return publishing.backup_layer(spark, layout, "app", run.run_ts.date())
