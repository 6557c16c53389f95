"""Connected components of a graph that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Cuts the lineage: later steps reread the files instead of computing the
    rows again, also after an executor is lost.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): every node with the smallest node it reaches.

    Alternates two steps until nothing changes: each node hangs its larger
    neighbours, then its smaller ones, on the smallest node it knows. The
    links shrink to one star for each component in a few rounds, whatever a
    component's size, and never leave the cluster. Joins are merge joins: a
    broadcast would gather the links at the driver.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        low = pairs.groupBy("node").agg(F.min("other").alias("low"))
        return pairs.join(low.hint("merge"), "node")

    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .distinct(), "links")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars.select("node", F.col("other").alias("component")).union(
                stars.select("other", "other").distinct())
        state = now
        both = stars.union(stars.select("other", "node"))
        large = (hang(both).where("other > node")
                 .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct())
        small = hang(large)
        stars = stored(small.select("node", F.col("low").alias("other"))
                       .union(small.where("other != low").select("other", "low")).distinct(), "links")
