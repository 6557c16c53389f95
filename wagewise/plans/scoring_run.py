"""One whole scoring run: from the raw extracts to published scores and updated histories."""

from __future__ import annotations

import datetime as dt
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.config import RunSpec
from wagewise.operators.versions import version_path
from wagewise.operators.windowing import analysis_window
from wagewise.plans import kpi, loading, publishing, quality, scoring
from wagewise.sources import fs
from wagewise.sources.sinks import write_version
from wagewise.sources.tables import Tables


class RunTables(Tables):
    """The tables of a folder, with the stage tables that runs have written below ``state_dir`` in place of its own."""

    def __init__(self, spark: SparkSession, base_dir: str, state_dir: str):
        super().__init__(spark, base_dir)
        self.state_dir = state_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name in publishing.ARCHIVED_TABLES:
            return self.spark.read.parquet(self.stage(name))
        return super().get(name)

    def stage(self, name: str) -> str:
        return f"{self.state_dir}/stages/{name}"

    def put(self, df: DataFrame, name: str, run: RunSpec) -> DataFrame:
        """Store ``df`` as the run's part of a stage table, unless it is complete, and read it back."""
        path = version_path(self.stage(name), run.run_seq)
        write_version(df, path)
        return self.spark.read.parquet(path)


def configured_run(config: DataFrame, run_seq: int, run_ts: dt.datetime) -> RunSpec:
    """The run at ``run_ts`` with the analysis window that the one-row ``config`` table asks for."""
    return RunSpec(run_seq, run_ts, *analysis_window(config, run_ts.date()))


def load_raw(spark: SparkSession, tables: RunTables, run: RunSpec) -> dict[str, str]:
    """Load the raw extracts for ``run``, once; returns where each loaded table lies.

    A run that is started again goes on with what it loaded first, so an
    extract that has changed since never mixes with earlier stages.
    """
    state = f"{tables.state_dir}/raw/run_seq={run.run_seq}"
    if not fs.exists(spark, f"{state}/_LOADED"):
        paths = {"txn_base": loading.write_transactions(tables.txn_base, state)[0],
                 "account_master": loading.write_accounts(spark, tables.account_master, state),
                 "balance_summary": loading.write_balances(tables.balance_summary, state)[0],
                 "loan_facts": loading.write_loans(tables.loan_facts, tables.account_master, state)}
        fs.write_text(spark, f"{state}/_LOADED", json.dumps(paths))
    return json.loads(fs.read_text(spark, f"{state}/_LOADED"))


def build_stages(spark: SparkSession, tables: RunTables, run: RunSpec) -> None:
    """Load and check the raw extracts and write the run's stage tables under its run_seq.

    Salary detection runs once and is stored for the stages that need it. A
    stage that an earlier attempt has completed is left alone.
    """
    put = partial(tables.put, run=run)
    put(quality.validate_transactions(tables.txn_base, tables.account_master, loading.TXN_SPAN), "transaction_checks")
    put(quality.validate_accounts(tables.account_master), "account_checks")
    paths = load_raw(spark, tables, run)
    transactions = loading.read_loaded_transactions(spark, paths["txn_base"])
    accounts, balances = (spark.read.parquet(paths[name]) for name in ("account_master", "balance_summary"))
    put(quality.validate_transactions(transactions, accounts, loading.TXN_SPAN), "loaded_transaction_checks")
    put(quality.validate_accounts(accounts), "loaded_account_checks")
    put(quality.control_totals(tables.txn_base, transactions), "control_totals")

    window = run.start, run.end
    detected = put(scoring.detect_salary(transactions), "detected_salary")
    metrics = put(scoring.build_salary_metrics(detected, *window), "salary_metrics")
    eligible = scoring.filter_accounts(accounts, detected, *window)
    fact = put(scoring.build_score_fact(eligible, metrics, balances, tables.loan_facts, *window), "score_fact")
    put(scoring.assign_segments(fact), "segments")
    scores = put(scoring.score_accounts(fact, detected, *window), "credit_score")
    outputs = (df.withColumn("run_seq", F.lit(run.run_seq)) for df in (metrics, fact, scores))
    put(quality.validate_scoring_outputs(*outputs).drop("run_seq"), "output_checks")


def scoring_run(spark: SparkSession, base_dir: str, run: RunSpec, state_dir: str, timeout_s: float = 300,
                poll_s: float = 10) -> bool:
    """Score ``run`` from the raw tables, report its KPIs and publish it once released; True when published.

    All state lies below ``state_dir``, where the histories continue from the
    latest earlier run. Every step either rewrites the same rows or skips what
    is complete, so a run that was stopped anywhere can be started again.
    """
    tables = RunTables(spark, base_dir, state_dir)
    build_stages(spark, tables, run)
    log = tables.put(kpi.kpi_log(spark, tables, [run]), "kpi_report", run)
    kpi.write_kpi_current(log.drop("run_seq"), f"{state_dir}/kpi_current")
    kpi.fold_kpi_history(spark, log, [run], state_dir)
    return publishing.daily_publish(spark, tables, run, publishing.Layout(f"{state_dir}/publishing"), state_dir,
                                    timeout_s=timeout_s, poll_s=poll_s)
