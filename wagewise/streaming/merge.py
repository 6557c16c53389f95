"""Upsert micro-batches into a partitioned Parquet table without rewriting what it holds.

Every batch writes files of its own: its rows go below ``partition=.../batch=N``
of the table, and stored rows that they replace are listed in
``<table>_replaced/batch=N``. Reading leaves these out, so each key has one row.
A batch therefore costs what its own rows and their keys cost, however many
partitions it touches.

What batch N writes follows from its rows and from earlier batches alone. One
that is replayed after a stop overwrites its own files with the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagewise.operators.dedup import latest_per_key
from wagewise.sources import fs


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows; unlike a frame made of an empty list it starts no Python workers and is known to be small."""
    return spark.range(0, 0, 1, 1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))


def _written(spark: SparkSession, path: str, schema: StructType, extra: str) -> DataFrame:
    """Rows of all batches below ``path``, with the number of their ``batch``."""
    schema = StructType([*schema.fields, *StructType.fromDDL(extra).fields])
    rows = spark.read.schema(schema).parquet(path) if fs.exists(spark, path) else _empty(spark, schema)
    # Without the column that the table is partitioned by.
    return rows.select(*schema.names)


def added(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Every row that a batch has added, replaced since or not."""
    return _written(spark, table, schema, "batch int")


def replaced(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Every row that a later ``batch`` has replaced; ``stored_in`` is the batch that had added it."""
    return _written(spark, f"{table}_replaced", schema, "stored_in int, batch int")


def current(spark: SparkSession, table: str, schema: StructType, key: str, before: int | None = None,
            only: DataFrame | None = None) -> DataFrame:
    """The row of every key, or of those in ``only``, and the ``batch`` that added it, as of now or ``before`` a batch."""
    rows, gone = added(spark, table, schema), replaced(spark, table, schema)
    if before is not None:
        rows, gone = rows.where(F.col("batch") < before), gone.where(F.col("batch") < before)
    if only is not None:
        rows = rows.join(only, key, "left_semi")
    return rows.join(gone.select(key, F.col("stored_in").alias("batch")), [key, "batch"], "left_anti").select(*rows.columns)


def merge_batch(spark: SparkSession, batch: DataFrame, table: str, batch_id: int, key: str, order: list[str],
                partition: tuple[str, Column]) -> None:
    """Upsert ``batch`` by ``key``: of all rows of a key, stored or new, the greatest by ``order`` stays (NULL lowest).

    ``order`` lists all other columns. ``partition`` is the name and value of the
    column that the table is partitioned by. Stored rows are looked up by the key
    column alone, and only those whose key comes again are read whole.
    """
    # A stream's own session runs without adaptive execution; ``spark`` has it.
    rows = _empty(spark, batch.schema).unionByName(batch)
    counted = rows.groupBy(key).count()
    known = added(spark, table, batch.schema).where(F.col("batch") < batch_id).select(key)
    # Few keys of a batch are stored already. Counted first, so that their size is known and they are sent to
    # the stored rows instead of the rows to them. Keys that only repeat within the batch would make the list long.
    met = counted.select(key).join(known, key, "left_semi").persist()
    met.count()
    again = counted.where("count > 1").select(key).union(met).persist()
    again.count()
    stored = current(spark, table, batch.schema, key, batch_id, met).withColumnRenamed("batch", "stored_in").persist()
    rivals = rows.join(again, key, "left_semi").withColumn("stored_in", F.lit(None).cast("int")).unionByName(stored)
    # Of equal rows the stored one stays.
    winners = latest_per_key(rivals, [key], [*order, "stored_in"]).where("stored_in IS NULL").drop("stored_in").persist()
    name, value = partition
    fresh = rows.join(again, key, "left_anti").withColumn(name, value)
    # Writing to the table makes Spark forget what was persisted of it, so this is settled before.
    beaten = stored.join(winners, key, "left_semi").localCheckpoint()
    (fresh.unionByName(winners.withColumn(name, value).repartition(name)).withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(name, "batch").parquet(table))
    beaten.write.mode("overwrite").parquet(f"{table}_replaced/batch={batch_id}")
    for frame in (winners, stored, again, met):
        frame.unpersist()
