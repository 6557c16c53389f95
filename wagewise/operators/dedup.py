"""Pick one version per key with a total order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, for each key, the row that is greatest by ``order`` (NULL lowest).

    ``order`` must list every non-key column that can differ between rows of
    a key, so ties are broken completely and the result is deterministic.
    Rows are combined on the map side before the shuffle, so those of a hot
    key do not pile up on one task. Where keys hardly repeat, repartition
    ``df`` by ``keys`` first: that leaves one sort instead of two.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    if rest:
        raise ValueError(f"columns {rest} are not ordered; the winner would be arbitrary")
    agg = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_w"))
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order]).select(*df.columns)
