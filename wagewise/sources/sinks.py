"""Sinks: table writes, immutable versions and CSV extracts.

Parquet folders cannot be updated in place, and overwriting a folder that the
same plan reads destroys the input. State is therefore kept as immutable
*versions*: each version is written to its own folder and counts only once
Spark's ``_SUCCESS`` marker is present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagewise.sources import fs


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` exists)."""
    return fs.exists(spark, path.rstrip("/") + "/_SUCCESS")


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` with ``df`` (truncate and insert).

    Partitions that ``df`` has no rows for go too, whatever the session's
    partition overwrite mode. ``df`` must not read from ``path``.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str, target_schema: StructType) -> None:
    """Append ``df`` to the table at ``path``, aligning columns by name.

    Columns the frame lacks are written as NULL, as an insert naming only
    some columns would leave them.
    """
    aligned = df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target_schema.fields
    ])
    aligned.write.mode("append").parquet(path)


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty typed table; an existing table is an error."""
    if fs.exists(spark, path):
        raise FileExistsError(path)
    spark.createDataFrame([], schema).write.parquet(path)


def stage_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view, replacing any earlier one."""
    df.createOrReplaceTempView(name)
    return df


def snapshot_table(spark: SparkSession, source_path: str, backup_root: str, name: str,
                   as_of: str) -> tuple[str, int]:
    """Copy a whole table to ``<backup_root>/<name>_<as_of>``, replacing it.

    Returns the backup name and the number of rows copied, counted by the
    write itself through an observation.
    """
    from pyspark.sql import Observation

    backup_name = f"{name}_{as_of}"
    obs = Observation(f"backup_{backup_name}")
    (spark.read.parquet(source_path).observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").parquet(f"{backup_root.rstrip('/')}/{backup_name}"))
    return backup_name, int(obs.get["rows"])


def write_version(df: DataFrame, path: str) -> bool:
    """Write an immutable version to ``path`` unless it is already complete.

    Returns True when this call wrote it. A half-written folder from a lost
    job has no ``_SUCCESS`` marker and is rewritten.
    """
    if is_complete(df.sparkSession, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as header-first CSV parts in folder ``path``; return rows.

    Values are quoted where needed and outer spaces are kept, so commas,
    quotes, newlines and padding survive a round trip (read back with
    ``multiLine=True``). NULL is an empty field and an empty string is a
    quoted empty field. An empty result still writes its header.
    """
    from pyspark.sql import Observation

    obs = Observation(f"export_{abs(hash(path))}")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite")
     .option("header", True)
     .option("escape", '"')
     .option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(path))
    return int(obs.get["rows"])


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract written by :func:`export_csv` back with ``schema``.

    An unquoted empty field is NULL and a quoted empty field ("") is an
    empty string: the NULL marker is set to a character that cannot occur
    in the file, so only truly empty fields map to NULL.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("nullValue", "\u0000").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .csv(path))
