"""Fixed-depth run histories stored as slot columns.

A history keeps, for each key, the values of the last ``depth`` runs in
columns ``<name>_this``, ``<name>_last1`` ... Applying a run shifts every
row one slot older (including keys absent from the run), writes the run's
values into the newest slot, inserts new keys and evicts rows whose value
slots are all NULL. The whole step is one full outer join and a projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SlotGroup:
    """Slot columns of one value, newest first, and the run column that fills them."""

    slots: tuple[str, ...]
    value: Column
    counts_for_eviction: bool = True


def shift_and_set(history: DataFrame, current: DataFrame, keys: list[str],
                  groups: list[SlotGroup], null_safe_keys: tuple[str, ...] = ()) -> DataFrame:
    """Apply one run to a slot history.

    ``current`` holds one row per key with the columns the groups' ``value``
    expressions read. Keys listed in ``null_safe_keys`` match NULL to NULL.
    Rows whose eviction slots are all NULL after the step are removed.
    """
    h = history.alias("h")
    c = current.withColumn("_in_run", F.lit(True)).alias("c")
    cond = None
    for k in keys:
        term = (F.col(f"h.{k}").eqNullSafe(F.col(f"c.{k}")) if k in null_safe_keys
                else F.col(f"h.{k}") == F.col(f"c.{k}"))
        cond = term if cond is None else cond & term
    joined = h.join(c, cond, "full")
    matched = F.col("c._in_run").isNotNull()
    cols = [F.when(matched, F.col(f"c.{k}")).otherwise(F.col(f"h.{k}")).alias(k) for k in keys]
    evict_cols = []
    for g in groups:
        newest = F.when(matched, g.value).otherwise(F.lit(None))
        cols.append(newest.cast(history.schema[g.slots[0]].dataType).alias(g.slots[0]))
        for older, newer in zip(g.slots[1:], g.slots[:-1]):
            cols.append(F.col(f"h.{newer}").alias(older))
        if g.counts_for_eviction:
            evict_cols.extend(g.slots)
    return joined.select(*cols).dropna(how="all", subset=evict_cols)


def slot_names(name: str, depth: int, suffix: str = "") -> tuple[str, ...]:
    """``name_this``, ``name_last1`` ... for a history of ``depth`` runs."""
    return tuple([f"{name}_this{suffix}"] + [f"{name}_last{i}{suffix}" for i in range(1, depth)])


def non_null_count(cols: list[str]) -> Column:
    """Number of non-NULL values among ``cols``."""
    total = F.lit(0)
    for c in cols:
        total = total + F.when(F.col(c).isNotNull(), 1).otherwise(0)
    return total


def null_as_zero_sum(cols: list[str]) -> Column:
    """Sum of ``cols`` with NULL counted as zero, as a double."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return total
