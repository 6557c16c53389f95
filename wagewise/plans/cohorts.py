"""How long accounts stay: activity across months from stored sketches, and survival of salaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagewise.functions import month_start
from wagewise.plans.scoring import salary_segment
from wagewise.sources import fs

#: Binary logarithm of a sketch's entries. Up to 8,192 accounts a sketch is exact; beyond, an intersection
#: is off by about 1 % of the union.
SKETCH_SIZE = 13


def add_months(txn: DataFrame, folder: str, months: list[dt.date] | None = None) -> None:
    """Store a sketch of the accounts active in each month below ``folder``.

    ``months`` (first days) limits the job to new months: only their rows are
    read, and only their sketches are replaced. By default all are built.
    """
    rows = txn.where("account_number IS NOT NULL AND tran_date IS NOT NULL")
    if months is not None:
        wanted = F.lit(False)
        for month in months:
            wanted |= (F.col("tran_date") >= F.lit(month)) & (F.col("tran_date") < F.add_months(F.lit(month), 1))
        rows = rows.where(wanted)
    (rows.groupBy(month_start("tran_date").alias("month")).agg(F.theta_sketch_agg("account_number", SKETCH_SIZE).alias("accounts"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(folder))


def retention(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of accounts active in both months, for every two months with a stored sketch.

    There is one small sketch for each month of the calendar. Each month meets
    the later ones through a list of months, as large as the result.
    """
    if not fs.exists(spark, folder):
        return spark.createDataFrame([], "month date, later_month date, active_both long")
    sketches = spark.read.schema("accounts binary, month date").parquet(folder)
    months = [r.month for r in sketches.select("month").orderBy("month").collect()]
    later = spark.createDataFrame([(a, b) for k, a in enumerate(months) for b in months[k + 1:]], "month date, later_month date")
    other = sketches.select(F.col("month").alias("later_month"), F.col("accounts").alias("later"))
    return later.join(sketches, "month").join(other, "later_month").select(
        "month", "later_month", F.theta_sketch_estimate(F.theta_intersection("accounts", "later")).alias("active_both"))


def salary_survival(detected: DataFrame, running_since: dt.date) -> DataFrame:
    """Share of accounts that still receive their salary after each number of months, per salary segment.

    The product-limit estimate: a salary with a credit in ``running_since`` or
    later has not ended, and counts only as long as it has been seen.
    """
    months = F.months_between(F.max("salary_month"), F.min("salary_month")).cast("int") + 1
    accounts = (detected.groupBy("account_number")
                .agg(months.alias("month_no"), (F.max("salary_month") < F.lit(running_since)).alias("over"),
                     salary_segment(F.sum("amount") / F.count("amount")).alias("segment")))
    counted = accounts.groupBy("segment", "month_no").agg(F.count(F.lit(1)).alias("accounts"), F.count_if("over").alias("ended"))
    longest = counted.groupBy("segment").agg(F.max("month_no").alias("longest"))
    calendar = longest.select("segment", F.explode(F.sequence(F.lit(1), "longest")).alias("month_no"))
    # One row for each segment and month is left.
    onward = Window.partitionBy("segment").orderBy("month_no")
    table = calendar.join(counted, ["segment", "month_no"], "left").fillna(0, ["accounts", "ended"]).withColumn(
        "at_risk", F.sum("accounts").over(onward.rowsBetween(0, Window.unboundedFollowing)))
    return table.select("segment", "month_no", "at_risk", "ended",
                        F.product(1 - F.col("ended") / F.col("at_risk")).over(onward).alias("survival"))
