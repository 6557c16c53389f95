"""Validation, profiling and reconciliation of the raw extracts.

Rules are counted with conditional aggregates in one pass per table;
uniqueness and reference rules first reduce the table to one row per key
(combined on the map side) and then join or count the much smaller result.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagewise.functions import canonical_text, direction, month_start
from wagewise.operators.dealing import deal


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def rule_rows(counts: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row frame of rule counts into (rule, violations, passed)."""
    return (counts.select(*[F.col(r).cast("bigint").alias(r) for r in rules])
            .unpivot([], rules, "rule", "violations")
            .select("rule", "violations", (F.col("violations") == 0).alias("passed")))


def _is_blank(c: Column) -> Column:
    return c.isNull() | F.regexp_like(c, F.lit(r"^\s*$"))


# --- profiling --------------------------------------------------------------

def _render(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType) or isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL values, min and max as text.

    Each column is profiled by its own aggregation over a one-column scan,
    so the whole table is read once in total and each distinct count
    shuffles only that column's values (deduplicated per task first).
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        parts.append(df.select(c).agg(
            F.lit(f.name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            (F.count(F.lit(1)) - F.count(c)).alias("nulls"),
            F.count_distinct(c).alias("distinct_values"),
            _render(F.min(c), f.dataType).alias("min_value"),
            _render(F.max(c), f.dataType).alias("max_value")))
    return _union(parts)


# --- transactions ------------------------------------------------------------

TXN_RULES = ["account_not_null", "tran_date_not_null", "amount_not_null", "tran_date_in_span",
             "dr_cr_valid", "amount_positive", "txn_id_unique", "account_known"]


def validate_transactions(txn_base: DataFrame, account_master: DataFrame,
                          span: tuple[dt.date, dt.date]) -> DataFrame:
    """Predicate, uniqueness and reference rules over every extract row."""
    lo, hi = span
    row_rules = txn_base.agg(
        F.count_if(F.col("account_number").isNull()).alias("account_not_null"),
        F.count_if(F.col("tran_date").isNull()).alias("tran_date_not_null"),
        F.count_if(F.col("amount").isNull()).alias("amount_not_null"),
        F.count_if(F.col("tran_date").isNotNull() & ~F.col("tran_date").between(F.lit(lo), F.lit(hi)))
        .alias("tran_date_in_span"),
        F.count_if(direction("dr_cr").isNull()).alias("dr_cr_valid"),
        F.count_if(F.col("amount") <= 0).alias("amount_positive"))
    repeated = (txn_base.groupBy("txn_id").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("txn_id_unique")))
    parents = account_master.select("account_number").where(F.col("account_number").isNotNull()).distinct()
    unknown = (txn_base.where(F.col("account_number").isNotNull()).groupBy("account_number")
               .agg(F.count(F.lit(1)).alias("n"))
               .join(parents, "account_number", "left_anti")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("account_known")))
    return _union([rule_rows(row_rules, TXN_RULES[:6]), rule_rows(repeated, ["txn_id_unique"]),
                   rule_rows(unknown, ["account_known"])])


# --- accounts ---------------------------------------------------------------

ACCOUNT_RULES = ["customer_not_null", "active_flag_valid", "product_present", "product_canonical",
                 "account_unique", "account_conflict", "opened_before_update"]


def validate_accounts(account_master: DataFrame) -> DataFrame:
    """Missing owners, bad flags, non-canonical products, repeated and conflicting accounts."""
    p = F.col("product")
    row_rules = account_master.agg(
        F.count_if(F.col("customer_code").isNull()).alias("customer_not_null"),
        F.count_if(F.col("active_flag").isNull() | ~F.col("active_flag").isin(0, 1)).alias("active_flag_valid"),
        F.count_if(_is_blank(p)).alias("product_present"),
        F.count_if(p.isNotNull() & (p != canonical_text(p))).alias("product_canonical"),
        F.count_if(F.col("open_date") > F.to_date("updated_at")).alias("opened_before_update"))
    per_row = account_master.groupBy(*account_master.columns).agg(F.count(F.lit(1)).alias("n"))
    per_account = per_row.groupBy("account_number").agg(F.sum("n").alias("rows"),
                                                        F.count(F.lit(1)).alias("versions"))
    keys = per_account.agg(
        F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows"))), F.lit(0)).alias("account_unique"),
        F.count_if(F.col("versions") > 1).alias("account_conflict"))
    rules = _union([rule_rows(row_rules, ["customer_not_null", "active_flag_valid", "product_present",
                                          "product_canonical", "opened_before_update"]),
                    rule_rows(keys, ["account_unique", "account_conflict"])])
    return rules


# --- stage tables -------------------------------------------------------------

SCORING_RULES = ["fact_without_metrics", "score_without_fact", "cp_out_of_range", "salary_order",
                 "salary_months_range", "salary_mismatch"]


def validate_scoring_outputs(salary_metrics: DataFrame, score_fact: DataFrame,
                             credit_score: DataFrame) -> DataFrame:
    """Per run: stage containment, value ranges and salary consistency."""
    zero = F.lit(0)
    none = F.lit(None).cast("decimal(18,2)")
    sm = salary_metrics.select(
        "run_seq", "account_number", F.lit(1).alias("sm"), zero.alias("sf"), zero.alias("cs"),
        none.alias("sf_avg"), none.alias("cs_avg"), zero.alias("cp_bad"),
        (~((F.col("min_salary") <= F.col("avg_salary")) & (F.col("avg_salary") <= F.col("max_salary"))))
        .cast("int").alias("order_bad"),
        ((F.col("salary_months") < 0) | (F.col("salary_months") > 12)).cast("int").alias("months_bad"))
    sf = score_fact.select(
        "run_seq", "account_number", zero.alias("sm"), F.lit(1).alias("sf"), zero.alias("cs"),
        F.col("avg_salary").cast("decimal(18,2)").alias("sf_avg"), none.alias("cs_avg"),
        zero.alias("cp_bad"), zero.alias("order_bad"), zero.alias("months_bad"))
    cp = F.col("confidence_percentage")
    cs = credit_score.select(
        "run_seq", "account_number", zero.alias("sm"), zero.alias("sf"), F.lit(1).alias("cs"),
        none.alias("sf_avg"), F.col("average_salary").cast("decimal(18,2)").alias("cs_avg"),
        (cp.isNotNull() & ((cp < 0) | (cp > 100))).cast("int").alias("cp_bad"),
        zero.alias("order_bad"), zero.alias("months_bad"))
    per = (sm.unionByName(sf).unionByName(cs).groupBy("run_seq", "account_number")
           .agg(*[F.sum(F.coalesce(F.col(c), zero)).alias(c)
                  for c in ("sm", "sf", "cs", "cp_bad", "order_bad", "months_bad")],
                F.max("sf_avg").alias("sf_avg"), F.max("cs_avg").alias("cs_avg")))
    counts = per.groupBy("run_seq").agg(
        F.sum(F.when(F.col("sm") == 0, F.col("sf")).otherwise(0)).alias("fact_without_metrics"),
        F.sum(F.when(F.col("sf") == 0, F.col("cs")).otherwise(0)).alias("score_without_fact"),
        F.sum("cp_bad").alias("cp_out_of_range"),
        F.sum("order_bad").alias("salary_order"),
        F.sum("months_bad").alias("salary_months_range"),
        F.sum(F.when((F.col("sf") > 0) & F.col("cs_avg").isNotNull() & (F.col("cs_avg") != F.col("sf_avg")),
                     F.col("cs")).otherwise(0)).alias("salary_mismatch"))
    return (counts.select("run_seq", *[F.col(r).cast("bigint").alias(r) for r in SCORING_RULES])
            .unpivot(["run_seq"], SCORING_RULES, "rule", "violations")
            .select("run_seq", "rule", "violations", (F.col("violations") == 0).alias("passed")))


# --- reconciliation -----------------------------------------------------------

def control_totals(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per month of tran_date (NULL its own month): rows and amounts on both sides."""
    def side(df, prefix):
        return (df.groupBy(month_start("tran_date").alias("month"))
                .agg(F.count(F.lit(1)).alias(f"{prefix}_rows"), F.sum("amount").alias(f"{prefix}_amount")))

    s, t = side(source, "source").alias("s"), side(target, "target").alias("t")
    j = s.join(t, F.col("s.month").eqNullSafe(F.col("t.month")), "full")
    sr = F.coalesce(F.col("source_rows"), F.lit(0)).cast("bigint")
    tr = F.coalesce(F.col("target_rows"), F.lit(0)).cast("bigint")
    return j.select(F.coalesce(F.col("s.month"), F.col("t.month")).alias("month"),
                    sr.alias("source_rows"), F.col("source_amount"),
                    tr.alias("target_rows"), F.col("target_amount"),
                    (sr - tr).alias("row_diff"),
                    (F.col("source_amount") - F.col("target_amount")).cast("decimal(28,2)").alias("amount_diff"))


def orphan_references(tables) -> DataFrame:
    """Per child reference: rows, orphan rows and keys, NULL references."""
    am = tables.account_master
    accounts = am.select("account_number").where(F.col("account_number").isNotNull()).distinct()
    customers = (am.select(F.col("customer_code").alias("account_number"))
                 .where(F.col("account_number").isNotNull()).distinct())
    checks = [("txn_base.account_number", tables.txn_base, "account_number", accounts),
              ("balance_summary.account_number", tables.balance_summary, "account_number", accounts),
              ("salary_metrics.account_number", tables.salary_metrics, "account_number", accounts),
              ("score_fact.account_number", tables.score_fact, "account_number", accounts),
              ("credit_score.account_number", tables.credit_score, "account_number", accounts),
              ("loan_facts.customer_code", tables.loan_facts, "customer_code", customers)]
    parts = []
    for name, child, col, parents in checks:
        per_key = child.groupBy(F.col(col).alias("account_number")).agg(F.count(F.lit(1)).alias("n"))
        marked = per_key.join(parents.withColumn("_p", F.lit(True)), "account_number", "left")
        ref = F.col("account_number").isNotNull()
        orphan = ref & F.col("_p").isNull()
        parts.append(marked.agg(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum(F.when(ref, F.col("n"))), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"),
            F.coalesce(F.sum(F.when(~ref, F.col("n"))), F.lit(0)).cast("bigint").alias("null_refs")))
    return _union(parts)


def duplicate_key_report(tables) -> DataFrame:
    """Every key occurring in two or more rows of a raw table, with its distinct versions.

    Rows are dealt by key once; there they are collapsed to distinct rows with
    their multiplicity and then counted per key, without a second shuffle.
    """
    specs = [("account_master", tables.account_master, ["account_number"]), ("txn_base", tables.txn_base, ["txn_id"]),
             ("loan_facts", tables.loan_facts, ["loan_id"]),
             ("balance_summary", tables.balance_summary, ["account_number", "tran_date"])]
    parts = []
    for name, df, keys in specs:
        key_cols = [F.col(c) for c in keys]
        if len(key_cols) == 1:
            key = key_cols[0].cast("string")
        else:
            key = F.concat(key_cols[0].cast("string"), F.lit("|"), F.date_format(key_cols[1], "yyyy-MM-dd"))
        present = reduce(lambda a, b: a & b, [c.isNotNull() for c in key_cols])
        distinct_rows = (deal(df.where(present), keys, df.count()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")))
        parts.append(distinct_rows.groupBy(*keys)
                     .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
                     .where(F.col("rows") >= 2).withColumn("key_value", key)
                     .select(F.lit(name).alias("table_name"), "key_value", "rows", "versions",
                             (F.col("versions") > 1).alias("conflicting")))
    return _union(parts)


def late_arrivals(txn_base: DataFrame) -> DataFrame:
    """Per value month: rows posted more than one and thirty days after value date."""
    lag = F.datediff(F.to_date("posted_at"), F.col("tran_date"))
    return (txn_base.where(F.col("tran_date").isNotNull())
            .groupBy(month_start("tran_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(lag > 1).alias("late_rows"),
                 F.count_if(lag > 30).alias("very_late_rows"), F.max(lag).alias("max_lag_days"))
            .withColumn("late_share", F.col("late_rows").cast("double") / F.col("rows")))


def product_code_variants(account_master: DataFrame) -> DataFrame:
    """Per raw product spelling: canonical form, rows and accounts."""
    return (account_master.where(F.col("product").isNotNull())
            .groupBy(F.col("product").alias("raw_product"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("account_number").alias("accounts"))
            .select("raw_product", canonical_text("raw_product").alias("canonical"), "rows", "accounts",
                    (F.col("raw_product") == canonical_text("raw_product")).alias("is_canonical")))
