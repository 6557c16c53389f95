"""Load the raw client extracts into typed, deduplicated raw tables.

Each loader is a pure function returning the loaded rows (and, where rows
can be rejected, a quarantine frame with a reason); ``write_*`` functions
store them. Deduplication picks a winner per key with one aggregation
(see :func:`wagewise.operators.dedup.latest_per_key`), so a hot key never
lands whole on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagewise.functions import canonical_text, direction, month_start
from wagewise.operators.dedup import latest_per_key
from wagewise.sources.sinks import overwrite_table

TXN_COLUMNS = ["txn_id", "account_number", "tran_date", "posted_at", "amount", "dr_cr",
               "tran_code", "narration", "channel", "is_salary"]
# Winner order for a txn_id: latest posting, then larger amount, then the
# remaining columns in table order.
TXN_WINNER_ORDER = ["posted_at", "amount", "account_number", "tran_date", "dr_cr", "tran_code",
                    "narration", "channel", "is_salary"]
# Value dates outside this span are invalid.
TXN_SPAN = (dt.date(2022, 1, 1), dt.date(2024, 12, 31))

ACCOUNT_COLUMNS = ["account_number", "customer_code", "active_flag", "product", "branch_code",
                   "holder_name", "open_date", "updated_at"]
# Winner order for an account: latest version, then the tie-break columns.
ACCOUNT_WINNER_ORDER = ["updated_at", "active_flag", "customer_code", "product", "holder_name",
                        "branch_code", "open_date"]

LOAN_COLUMNS = ["loan_id", "customer_code", "product", "sanction_date", "sanctioned_amount",
                "outstanding_amount", "status"]


# --- transactions ---------------------------------------------------------

def latest_transactions(txn_base: DataFrame) -> DataFrame:
    """One row per txn_id: its latest correction, exact repeats collapsed.

    Few rows share a txn_id, so combining them ahead of the shuffle would sort
    the whole extract for nothing. It is dealt by txn_id first and sorted once.
    """
    return latest_per_key(txn_base.select(*TXN_COLUMNS).repartition("txn_id"), ["txn_id"], TXN_WINNER_ORDER)


def transaction_reason(span: tuple[dt.date, dt.date] = TXN_SPAN):
    """Why a kept transaction is invalid, or NULL when it is valid."""
    lo, hi = span
    return (F.when(F.col("account_number").isNull(), F.lit("account_number_null"))
            .when(F.col("tran_date").isNull(), F.lit("tran_date_null"))
            .when(F.col("amount").isNull(), F.lit("amount_null"))
            .when(~F.col("tran_date").between(F.lit(lo), F.lit(hi)), F.lit("tran_date_out_of_span"))
            .when(direction("dr_cr").isNull(), F.lit("dr_cr_invalid")))


def classify_transactions(txn_base: DataFrame, span: tuple[dt.date, dt.date] = TXN_SPAN) -> DataFrame:
    """Latest row per txn_id with a ``reason`` column (NULL when valid)."""
    return latest_transactions(txn_base).withColumn("reason", transaction_reason(span))


def load_transactions(txn_base: DataFrame, span: tuple[dt.date, dt.date] = TXN_SPAN
                      ) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantine) for the transaction extract.

    Loaded rows have dr_cr normalised to 'C' or 'D'; every other value is
    unchanged. Quarantined rows keep their raw values plus ``reason``.
    """
    classified = classify_transactions(txn_base, span)
    loaded = (classified.where(F.col("reason").isNull())
              .withColumn("dr_cr", direction("dr_cr")).select(*TXN_COLUMNS))
    quarantine = classified.where(F.col("reason").isNotNull())
    return loaded, quarantine


def write_transactions(txn_base: DataFrame, out_dir: str,
                       span: tuple[dt.date, dt.date] = TXN_SPAN) -> tuple[str, str]:
    """Load and store the extract in one pass; return (loaded, quarantine) paths.

    One job deduplicates, classifies and writes both outputs, partitioned by
    status and by month of tran_date. Rows are gathered by these two before the
    write, so a month has few large files instead of one from every task.
    Reloading the same extract rewrites identical tables.
    """
    root = f"{out_dir.rstrip('/')}/transactions"
    classified = classify_transactions(txn_base, span)
    out = (classified
           .withColumn("status", F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined"))
           .withColumn("dr_cr", F.when(F.col("reason").isNull(), direction("dr_cr"))
                       .otherwise(F.col("dr_cr")))
           .withColumn("tran_month", month_start("tran_date")))
    overwrite_table(out.hint("rebalance", "status", "tran_month"), root, ["status", "tran_month"])
    return f"{root}/status=loaded", f"{root}/status=quarantined"


def read_loaded_transactions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*TXN_COLUMNS)


# --- accounts -------------------------------------------------------------

def merge_accounts(extract: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current-state account table after merging ``extract`` into ``current``.

    The version with the latest updated_at wins; ties go to the tie-break
    columns, NULL lowest. Merging an extract twice, or an older extract
    afterwards, changes nothing.
    """
    rows = extract.select(*ACCOUNT_COLUMNS)
    if current is not None:
        rows = rows.unionByName(current.select(*ACCOUNT_COLUMNS))
    return latest_per_key(rows, ["account_number"], ACCOUNT_WINNER_ORDER)


def load_accounts(account_master: DataFrame) -> DataFrame:
    """Current-state accounts from one extract."""
    return merge_accounts(account_master)


def write_accounts(spark: SparkSession, account_master: DataFrame, state_dir: str) -> str:
    """Merge the extract into the stored account table as a new version."""
    from wagewise.operators.versions import latest_version, version_path

    root = f"{state_dir.rstrip('/')}/accounts_current"
    last = latest_version(spark, root, key="version")
    current = spark.read.parquet(version_path(root, last, "version")) if last is not None else None
    path = version_path(root, (last or 0) + 1, "version")
    merge_accounts(account_master, current).write.mode("overwrite").parquet(path)
    return path


# --- balances -------------------------------------------------------------

def classify_balances(balance_summary: DataFrame) -> DataFrame:
    """Distinct readings, and all without a balance, with a ``reason`` where they can't be loaded.

    Readings of one account and day are dealt to one task once; they are compared and freed of repeats there.
    """
    keys = ["account_number", "tran_date"]
    same_day = Window.partitionBy(*keys)
    in_order = same_day.orderBy("balance")
    balance = F.col("balance")
    reason = (F.when(balance.isNull(), "balance_null")
              .when(F.min("balance").over(same_day) != F.max("balance").over(same_day), "conflicting_balance"))
    marked = balance_summary.select(*keys, "balance").select(
        "*", reason.alias("reason"), F.lag("balance").over(in_order).eqNullSafe(balance).alias("repeated"))
    return marked.where(balance.isNull() | ~F.col("repeated")).drop("repeated")


def load_balances(balance_summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantine) for month-end balance readings.

    Every row with a NULL balance is quarantined; among the others, exact
    repeats count once and an (account, date) holding two different balances is
    quarantined whole and not loaded.
    """
    rows = classify_balances(balance_summary)
    return rows.where("reason IS NULL").drop("reason"), rows.where("reason IS NOT NULL")


def write_balances(balance_summary: DataFrame, out_dir: str) -> tuple[str, str]:
    """Store loaded balances by month of reading, and the quarantine, in one pass; return (loaded, quarantine) paths."""
    root = f"{out_dir.rstrip('/')}/balances"
    out = (classify_balances(balance_summary)
           .withColumn("status", F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined"))
           .withColumn("reading_month", month_start("tran_date")))
    overwrite_table(out.hint("rebalance", "status", "reading_month"), root, ["status", "reading_month"])
    return f"{root}/status=loaded", f"{root}/status=quarantined"


# --- loans ----------------------------------------------------------------

def load_loans(loan_facts: DataFrame, account_master: DataFrame) -> DataFrame:
    """One row per loan with normalised product/status and ``known_customer``."""
    loans = latest_per_key(loan_facts.select(*LOAN_COLUMNS), ["loan_id"], LOAN_COLUMNS[1:])
    owners = (account_master.where(F.col("customer_code").isNotNull())
              .select("customer_code").distinct().withColumn("_known", F.lit(True)))
    return (loans.join(owners, "customer_code", "left")
            .select("loan_id", "customer_code",
                    canonical_text("product").alias("product"),
                    "sanction_date", "sanctioned_amount", "outstanding_amount",
                    canonical_text("status").alias("status"),
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known_customer")))


def write_loans(loan_facts: DataFrame, account_master: DataFrame, out_dir: str) -> str:
    path = f"{out_dir.rstrip('/')}/loans"
    load_loans(loan_facts, account_master).write.mode("overwrite").parquet(path)
    return path
