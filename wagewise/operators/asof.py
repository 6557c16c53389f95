"""As-of join: the latest reading ahead of each event."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewise.functions import month_start


def latest_before(events: DataFrame, readings: DataFrame, key: str, event_time: str, reading_time: str,
                  period: Callable[[Column], Column] = month_start) -> DataFrame:
    """``events`` with ``reading``: the latest row of ``readings`` with the same ``key``, dated strictly before them.

    A window over each key would gather a hot one in one task. Time is cut
    into periods instead: a window covers one key's rows of one period, and what
    earlier periods hand on is found among one row for each. ``reading`` is a
    struct of the reading's time and its other columns, NULL if there is none;
    of readings of the same time the greatest counts.
    """
    others = [c for c in readings.columns if c not in (key, reading_time)]
    rows = (events.select(F.col(key).alias("key"), F.col(event_time).alias("at"), F.struct(*events.columns).alias("event"))
            .unionByName(readings.select(F.col(key).alias("key"), F.col(reading_time).alias("at"),
                                         F.struct(reading_time, *others).alias("reading")), allowMissingColumns=True)
            .withColumn("period", period(F.col("at"))))
    # Events come ahead of readings of the same time, so that these don't count.
    inside = Window.partitionBy("key", "period").orderBy("at", F.col("event").isNull(), "reading")
    earlier = Window.partitionBy("key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (rows.groupBy("key", "period").agg(F.max("reading").alias("newest"))
                 .select("key", "period", F.last("newest", ignorenulls=True).over(earlier).alias("carried")))
    found = (rows.withColumn("here", F.last("reading", ignorenulls=True).over(inside)).where("event IS NOT NULL")
             .join(handed_on, ["key", "period"], "left"))
    return found.select("event.*", F.coalesce("here", "carried").alias("reading"))
