"""Salaries as employers order them and accounts receive them: cushions, matches and changes."""

from __future__ import annotations

import datetime as dt
from bisect import insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagewise.functions import month_start
from wagewise.operators.asof import latest_before


def balance_at_salary(detected: DataFrame, balances: DataFrame) -> DataFrame:
    """What was left in the account before each detected salary: its latest balance from an earlier day."""
    found = latest_before(detected.select("txn_id", "account_number", "tran_date", "amount"),
                          balances.select("account_number", F.col("tran_date").alias("balance_date"), "balance"),
                          "account_number", "tran_date", "balance_date")
    return found.select("txn_id", "account_number", "tran_date", "amount", "reading.balance_date", "reading.balance")


# --- orders and credits -----------------------------------------------------------

def served(days: Column, patience: int) -> Column:
    """Which credits serve which orders, from ``days``: an array of (day, orders, credits) in sequence.

    A day's credits serve the orders of up to ``patience`` days before and its
    own, oldest first. Returns an array of (pay_day, order, credit_day, credit, n): the ``n`` orders
    from number ``order`` of their day on take the credits from number ``credit``
    of theirs on. That is what each order gets when it takes the earliest credit
    that no order ahead of it has taken.
    """
    waiting = "array<struct<day:int,next:bigint,left:bigint>>"
    flows = "array<struct<pay_day:int,order:bigint,credit_day:int,credit:bigint,n:bigint>>"
    start = F.struct(F.array().cast(waiting).alias("waiting"), F.array().cast(flows).alias("flows"))

    def serve(state: Column, today: Column) -> Column:
        open_days = F.concat(F.filter(state.waiting, lambda w: (w.left > 0) & (w.day >= today.day - patience)), F.array(
            F.struct(today.day.alias("day"), F.lit(1).cast("long").alias("next"), today.orders.alias("left"))))
        ahead = lambda i: F.aggregate(F.slice(open_days, F.lit(1), i), F.lit(0).cast("long"), lambda total, w: total + w.left)
        given = F.transform(open_days, lambda w, i: F.struct(
            w.day.alias("day"), w.next.alias("next"), w.left.alias("left"), ahead(i).alias("ahead"),
            F.greatest(F.lit(0).cast("long"), F.least(w.left, today.credits - ahead(i))).alias("n")))
        return F.struct(
            F.transform(given, lambda g: F.struct(g.day.alias("day"), (g.next + g.n).alias("next"), (g.left - g.n).alias("left")))
            .alias("waiting"),
            F.concat(state.flows, F.transform(F.filter(given, lambda g: g.n > 0), lambda g: F.struct(
                g.day.alias("pay_day"), g.next.alias("order"), today.day.alias("credit_day"), (g.ahead + 1).alias("credit"),
                g.n.alias("n")))).alias("flows"))

    return F.aggregate(days, start, serve, lambda state: state.flows)


def match_payroll_orders(orders: DataFrame, credits: DataFrame, patience: int = 3) -> DataFrame:
    """Every payroll order with the credit it caused, each credit used once.

    An order may take a credit of its account and amount dated on its pay
    date or up to ``patience`` days later. Orders take turns by pay date and
    order_id; each gets the earliest credit left, by date and txn_id. Orders and
    credits are counted by day first: who serves whom follows from the counts,
    and rows are then joined by their number within the day. So the rows of a busy account
    and amount meet only those of the same day.
    """
    key = ["account_number", "amount"]
    numbered = lambda df, day, order: df.withColumn(
        "number", F.row_number().over(Window.partitionBy(*key, day).orderBy(order)).cast("long"))
    count = lambda df, day, side: df.groupBy(*key, F.unix_date(day).alias("day")).agg(F.count(F.lit(1)).alias(side))
    per_day = (count(orders, "pay_date", "orders").unionByName(count(credits, "tran_date", "credits"), allowMissingColumns=True)
               .groupBy(*key, "day").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("orders", "credits"))))
    days = (per_day.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("day", "orders", "credits"))).alias("days"),
                                      F.sum("orders").alias("orders"), F.sum("credits").alias("credits"))
            .where("orders > 0 AND credits > 0"))
    flows = days.select(*key, F.inline(served(F.col("days"), patience))).select(
        *key, F.date_from_unix_date("pay_day").alias("pay_date"), "order", F.date_from_unix_date("credit_day").alias("credit_date"),
        "credit", "n")
    o, f = numbered(orders, "pay_date", "order_id").alias("o"), flows.alias("f")
    same = [F.col(f"o.{c}") == F.col(f"f.{c}") for c in (*key, "pay_date")]
    turn = F.col("o.number") - F.col("f.order")
    placed = o.join(f, [*same, (turn >= 0) & (turn < F.col("f.n"))], "left").select(
        *(F.col(f"o.{c}") for c in orders.columns), "credit_date", (F.col("credit") + turn).alias("number")).alias("o")
    c = numbered(credits.select("txn_id", "tran_date", *key), "tran_date", "txn_id").alias("c")
    return placed.join(c, [*(F.col(f"o.{k}") == F.col(f"c.{k}") for k in (*key, "number")),
                           F.col("o.credit_date") == F.col("c.tran_date")], "left").select(
        "order_id", "employer", "o.account_number", "pay_date", "o.amount", "txn_id", "tran_date")


# --- raises and cuts ----------------------------------------------------------------

def level_starts(amounts: list[int], least: int = 3) -> list[int]:
    """Where the levels of a series begin, in the cheapest split into levels of ``least`` values or more.

    A split costs the distances of all values from the lower median of their
    level, and half the lower median of the whole series for every level after
    the first. Among equals, fewer levels and then earlier starts win. A
    series that is too short has no level.
    """
    n = len(amounts)
    if n < least:
        return []
    extra = sorted(amounts)[(n + 1) // 2 - 1]
    # Twice the cost, the number of levels and the starts of the later ones, for the values from each place on.
    best: list[tuple | None] = [None] * n + [(-extra, 0, ())]
    for start in range(n - least, -1, -1):
        level: list[int] = amounts[start:start + least - 1]
        level.sort()
        for end in range(start + least, n + 1):
            insort(level, amounts[end - 1])
            if best[end] is None:
                continue
            half = (len(level) + 1) // 2
            distance = sum(level[half:]) - sum(level[:half]) + level[half - 1] * (2 * half - len(level))
            cost, levels, starts = best[end]
            found = (cost + extra + 2 * distance, levels + 1, (end, *starts) if end < n else ())
            if best[start] is None or found < best[start]:
                best[start] = found
    return [0, *best[0][2]]


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def starts_of_levels(series: pa.Array) -> pa.Array:
    return pa.array([level_starts(amounts) for amounts in series.to_pylist()], pa.list_(pa.int32()))


def monthly_salaries(orders: DataFrame, income: DataFrame, since: dt.date) -> DataFrame:
    """(account_number, month, amount): the largest order of each month before ``since``, received income from then on."""
    ordered = (orders.where(F.col("pay_date") < F.lit(since)).groupBy("account_number", month_start("pay_date").alias("month"))
               .agg(F.max("amount").cast("decimal(28,2)").alias("amount")))
    received = income.where(F.col("month") >= F.lit(since)).select(
        "account_number", "month", F.col("salary_amount").cast("decimal(28,2)").alias("amount"))
    return ordered.unionByName(received).where("amount > 0 AND account_number IS NOT NULL")


def salary_change_points(monthly: DataFrame) -> DataFrame:
    """Levels of every account's salary, with the change from one to the next.

    An account has one amount a month, so its series stays short however
    large the tables are.
    """
    series = (monthly.groupBy("account_number").agg(F.sort_array(F.collect_list(F.struct("month", "amount"))).alias("s"))
              .withColumn("starts", starts_of_levels(F.transform("s", lambda x: (x.amount * 100).cast("long")))))
    level = lambda i: F.slice("s", F.get("starts", i) + 1, F.coalesce(F.get("starts", i + 1), F.size("s")) - F.get("starts", i))
    levels = series.select("account_number", F.posexplode(F.transform("starts", lambda _, i: level(i)))).select(
        "account_number", F.get("col", F.lit(0)).month.alias("from_month"), F.element_at("col", -1).month.alias("to_month"),
        F.size("col").cast("long").alias("months"),
        F.element_at(F.sort_array(F.transform("col", lambda x: x.amount)), F.floor((F.size("col") + 1) / 2).cast("int")).alias("salary"))
    before = F.lag("salary").over(Window.partitionBy("account_number").orderBy("from_month"))
    return levels.withColumn("change", (F.col("salary") - before).cast("decimal(28,2)"))
