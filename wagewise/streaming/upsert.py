"""Upsert a micro-batch into a partitioned Parquet table, restart-safe.

Parquet has no MERGE, so a batch rewrites only the partitions it touches:

1. the batch's keys are looked up in the target (a one-column scan) to
   find the partitions holding older versions of them;
2. those partitions plus the batch are resolved into their new content,
   which is written to a staging folder named after the batch id;
3. the staged partitions replace the target's with a dynamic partition
   overwrite, and partitions left empty are replaced by empty ones.

Step 2 reads the target and writes elsewhere, so the target is never read
and overwritten by the same plan. If a job dies after staging, the retried
batch (Structured Streaming replays the same batch id) reuses the complete
staging folder instead of recomputing it from a half-replaced target.

A batch only starts once the one before it is committed, so it first deletes
what earlier batches of the same run have staged. Stages that a stopped run
left behind stay: one for each restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.sources import fs


def discard(spark: SparkSession, stages: list[str], batch_id: int) -> None:
    """Delete the ``stages`` that this run made for batches before ``batch_id``, all of them committed."""
    for stage in [s for s in stages if not s.endswith(f"/batch={batch_id}")]:
        fs.delete(spark, stage)
        stages.remove(stage)


def upsert_partitions(spark: SparkSession, batch: DataFrame, target: str, staging_root: str,
                      batch_id: int, key: list[str], partition_col: str,
                      resolve: Callable[[DataFrame], DataFrame], stages: list[str] | None = None) -> None:
    """Merge ``batch`` (already carrying ``partition_col``) into ``target``.

    ``stages`` lists the staging folders that the caller's run has made;
    without it none is deleted.

    ``resolve`` receives the union of the touched partitions' rows and the
    batch rows and returns the new content of those partitions.
    """
    stage = f"{staging_root.rstrip('/')}/batch={batch_id}"
    # Written last, so it alone tells that the stage is whole.
    marker = f"{stage}/_PARTITIONS"
    stages = [] if stages is None else stages
    discard(spark, stages, batch_id)
    if not fs.exists(spark, marker):
        stages.append(stage)
        exists = has_partitions(spark, target, partition_col)
        parts_batch = [r[0] for r in batch.select(partition_col).distinct().collect()]
        if exists:
            current = spark.read.parquet(target)
            lookup = current.select(*key, partition_col)
            if len(key) == 1:
                # Files are sorted by key within each partition, so a range
                # filter on the batch's key bounds lets Parquet statistics
                # skip row groups that cannot hold any of the batch's keys.
                lo, hi = batch.agg(F.min(key[0]), F.max(key[0])).collect()[0]
                lookup = lookup.where(F.col(key[0]).between(lo, hi))
            touched = (lookup.join(batch.select(*key).distinct(), key, "left_semi")
                       .select(partition_col).distinct().collect())
            parts = sorted({*parts_batch, *[r[0] for r in touched]}, key=lambda v: (v is None, v))
            old = current.where(F.col(partition_col).isin([p for p in parts if p is not None])
                                | (F.col(partition_col).isNull() if None in parts else F.lit(False)))
            rows = old.unionByName(batch.select(*old.columns))
        else:
            parts = parts_batch
            # A stream's own session runs without adaptive execution; ``spark`` has it.
            rows = spark.createDataFrame([], batch.schema).unionByName(batch)
        # Dealt by partition first: else every task would write a file to every partition.
        merged = resolve(rows).hint("rebalance", partition_col).sortWithinPartitions(partition_col, *key)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(partition_col).parquet(stage))
        fs.write_text(spark, marker, "\n".join(_folder_value(p) for p in parts))
    staged = spark.read.parquet(stage)
    _replace(staged.sortWithinPartitions(partition_col, *key), target, partition_col)
    written = {_folder_value(r[0]) for r in staged.select(partition_col).distinct().collect()}
    listed = (fs.read_text(spark, marker) or "").split("\n")
    emptied = [p for p in listed if p and p not in written]
    if emptied:
        # A partition whose last row moved elsewhere gets no row from the
        # dynamic overwrite, so its folder is overwritten with an empty,
        # schema-only file instead.
        data_schema = staged.drop(partition_col).schema
        for p in emptied:
            (spark.createDataFrame([], data_schema).write.mode("overwrite")
             .parquet(f"{target.rstrip('/')}/{partition_col}={p}"))


def _folder_value(value) -> str:
    """How a partition value appears in its folder name (NULL has a reserved name)."""
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def has_partitions(spark: SparkSession, target: str, partition_col: str) -> bool:
    """True once the target holds a partition folder.

    A dynamic partition overwrite leaves no ``_SUCCESS`` marker at the
    table root, so the partition folders themselves are the evidence.
    """
    return any(n.startswith(f"{partition_col}=") for n in fs.list_names(spark, target))


def _replace(df: DataFrame, target: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(target))
