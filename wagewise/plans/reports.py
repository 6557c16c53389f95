"""Monitoring extracts and their routing to user groups.

The export catalog is a control table: it is the only data brought to the
driver, one small row per export. Each export is an ordinary distributed
scan, filter and CSV write; independent exports run as concurrent Spark
jobs. Routing is two aggregations over all groups at once, not a query
per group.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagewise.sources.sinks import export_csv
from wagewise.sources.tables import read_table

EXPORT_STATUS_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("csv_file_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

# Where the mailer finds the extracts; attachment paths are built from it.
REPORT_BASE = "/data/reports/monitor_result/"


def unsafe_file_name(name: str | None) -> bool:
    """A file name that could escape the output folder."""
    return name is None or name.strip() == "" or "/" in name or "\\" in name or ".." in name


def apply_filter_logic(df: DataFrame, predicate: str | None) -> DataFrame:
    """Keep the rows for which the SQL predicate holds; NULL or blank keeps all.

    The predicate is a Spark SQL expression evaluated on the executors. It
    may name any column of the table, so the catalog must be trusted.
    """
    if predicate is None or predicate.strip() == "":
        return df
    return df.where(F.expr(predicate))


def _export_one(spark: SparkSession, base_dir: str, out_dir: str, row) -> tuple:
    name = row["csv_file_name"]
    if unsafe_file_name(name):
        return (row["id"], name, "rejected_name", None)
    try:
        df = apply_filter_logic(read_table(spark, base_dir, row["table_name"]), row["filter_logic"])
        n = export_csv(df, f"{out_dir.rstrip('/')}/{name}.csv")
        return (row["id"], name, "ok", n)
    except Exception:
        return (row["id"], name, "failed", None)


def export_monitor_tables(spark: SparkSession, catalog: DataFrame, base_dir: str, out_dir: str,
                          parallelism: int = 4) -> DataFrame:
    """Write one header-first CSV per catalog row and report each outcome.

    A failing predicate fails only its own row. Names with path separators
    or '..' are rejected and nothing is written for them.
    """
    rows = catalog.select("id", "table_name", "filter_logic", "csv_file_name").collect()
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(lambda r: _export_one(spark, base_dir, out_dir, r), rows))
    return spark.createDataFrame(results, EXPORT_STATUS_SCHEMA)


def group_recipients(report_users: DataFrame, user_group: DataFrame) -> DataFrame:
    """Per group: sorted member addresses; repeats kept, NULL and unknown users skipped."""
    users = report_users.select(F.col("id").alias("user_id"), "email").where(F.col("email").isNotNull())
    return (user_group.join(users, "user_id", "inner").groupBy("group_id")
            .agg(F.sort_array(F.collect_list("email")).alias("recipients")))


def group_attachments(group_table: DataFrame, monitor_tables: DataFrame, base: str = REPORT_BASE) -> DataFrame:
    """Per group: sorted extract paths of its subscriptions to known exports."""
    exports = monitor_tables.select(F.col("id").alias("table_id"), "csv_file_name")
    return (group_table.join(exports, "table_id", "inner")
            .groupBy("group_id")
            .agg(F.sort_array(F.collect_list(F.concat(F.lit(base), F.col("csv_file_name"), F.lit(".csv"))))
                 .alias("attachments")))


def distribution_manifest(report_users: DataFrame, user_group: DataFrame, group_table: DataFrame,
                          monitor_tables: DataFrame, base: str = REPORT_BASE) -> DataFrame:
    """One row per group with at least one known export: recipients and attachments."""
    return (group_attachments(group_table, monitor_tables, base)
            .join(group_recipients(report_users, user_group), "group_id", "left")
            .select("group_id", "recipients", "attachments"))


def group_routing_audit(report_users: DataFrame, user_group: DataFrame, group_table: DataFrame,
                        monitor_tables: DataFrame) -> DataFrame:
    """Checks of the routing tables; ``passed`` when a check finds nothing."""
    email = F.col("email")
    blank = email.isNull() | F.regexp_like(email, F.lit(r"^\s*$"))
    ids = report_users.select(F.col("id").alias("user_id")).distinct()
    known_members = user_group.join(ids, "user_id", "left_semi")
    exports = monitor_tables.select(F.col("id").alias("table_id")).distinct()

    def one(name, df):
        return df.select(F.lit(name).alias("check_name"), F.col("n").cast("bigint").alias("items"))

    checks = [
        one("users_without_email", report_users.agg(F.count_if(blank).alias("n"))),
        one("shared_emails", report_users.where(~blank)
            .groupBy(F.lower(F.trim(email)).alias("e")).agg(F.count_distinct("id").alias("u"))
            .agg(F.count_if(F.col("u") >= 2).alias("n"))),
        one("unknown_members", user_group.join(ids, "user_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))),
        one("repeated_memberships", user_group.groupBy("user_id", "group_id").agg(F.count(F.lit(1)).alias("c"))
            .agg(F.count_if(F.col("c") > 1).alias("n"))),
        one("groups_without_members", group_table.select("group_id").distinct()
            .join(known_members, "group_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))),
        one("unknown_exports", group_table.join(exports, "table_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))),
        one("unsubscribed_exports", exports.join(group_table, "table_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("n"))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.col("items") == 0)
