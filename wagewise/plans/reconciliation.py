"""Row-level reconciliation: which rows explain a difference in control totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.plans.loading import TXN_COLUMNS

#: Branches at each of the two levels of a checksum tree.
FAN_OUT = 1024


def branch(key: str) -> tuple[Column, Column]:
    """Branch and leaf of a row in the checksum tree."""
    leaf = F.pmod(F.xxhash64(key), F.lit(FAN_OUT * FAN_OUT))
    return F.floor(leaf / FAN_OUT).cast("int"), leaf.cast("int")


def checksums(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """(branch, leaf, rows, checksum): what lies below every leaf, whatever its order.

    Can be stored with a table, so that it need not be read again to be
    compared. Its size is bounded by the number of leaves.
    """
    upper, leaf = branch(key)
    return (rows.groupBy(upper.alias("branch"), leaf.alias("leaf"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("checksum")))


def differing_leaves(left: DataFrame, right: DataFrame) -> DataFrame:
    """(leaf) of two trees of checksums that differ; leaves are only compared below branches that differ."""
    def unequal(level: str, trees: tuple[DataFrame, DataFrame]) -> DataFrame:
        sums = [t.groupBy(level).agg(F.sum("rows").alias("rows"), F.sum("checksum").alias("checksum")) for t in trees]
        both = sums[0].withColumn("side", F.lit(1)).unionByName(sums[1].withColumn("side", F.lit(-1)))
        return (both.groupBy(level).agg(F.sum(F.col("side") * F.col("rows")).alias("rows"),
                                        F.sum(F.col("side") * F.col("checksum")).alias("checksum"))
                .where("rows != 0 OR checksum != 0").select(level))

    branches = F.broadcast(unequal("branch", (left, right)))
    return unequal("leaf", (left.join(branches, "branch", "left_semi"), right.join(branches, "branch", "left_semi")))


def reconcile_transactions(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Every transaction by which the extract and the loaded table differ, and why.

    Both sides are summed up in trees of checksums first. Only rows below leaves that
    differ are then shuffled and compared, so reconciling two nearly equal
    tables costs little more than reading them once.
    """
    both = [df.select(*TXN_COLUMNS) for df in (source, loaded)]
    leaves = F.broadcast(differing_leaves(*(checksums(df, "txn_id", TXN_COLUMNS) for df in both)))
    near = lambda df: df.withColumn("leaf", branch("txn_id")[1]).join(leaves, "leaf", "left_semi")
    row = F.struct(*(c for c in TXN_COLUMNS if c != "txn_id"))
    extract = near(both[0]).groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("source_rows"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"),
        F.min(row).alias("lowest"), F.max(row).alias("highest"))
    kept = near(both[1]).select("txn_id", F.struct(F.coalesce("amount", F.lit(0)).alias("amount"), "dr_cr").alias("kept"))
    compared = extract.join(kept, "txn_id", "left")
    corrected = ~F.col("lowest").eqNullSafe(F.col("highest"))
    reason = (F.when(F.col("kept").isNull(), "invalid").when(corrected, "corrected").when(F.col("source_rows") > 1, "repeated")
              .when(F.col("lowest.dr_cr") != F.col("kept.dr_cr"), "normalised"))
    return compared.select(
        "txn_id", reason.alias("reason"), "source_rows", F.col("kept").isNotNull().cast("int").alias("loaded_rows"),
        (F.col("amount") - F.coalesce("kept.amount", F.lit(0))).cast("decimal(28,2)").alias("amount_diff")).where("reason IS NOT NULL")
