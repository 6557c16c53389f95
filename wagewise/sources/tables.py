"""Scans of the batch's tables.

Tables live as Parquet under a base folder, one ``<name>.parquet`` each,
grouped into layers by the caller (raw extracts, processing stage tables,
application layer). All scans are lazy: Catalyst prunes the columns a job
uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw client extracts.
RAW_TABLES = ("account_master", "txn_base", "balance_summary", "loan_facts")
# Stage tables produced by the scoring stages, one row per account and run.
PROCESSING_TABLES = ("salary_metrics", "score_fact", "credit_score")
# Control tables: release flags, export catalog and report routing.
CONTROL_TABLES = ("check_signal", "monitor_tables", "report_users", "user_group", "group_table")

LAYER_TABLES = {
    "raw": RAW_TABLES,
    "processing": PROCESSING_TABLES,
    "master": CONTROL_TABLES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, layer: str | None = None) -> DataFrame:
    """Scan table ``name``; ``layer`` only documents where it belongs.

    A layer that does not hold the table is an error, so a catalog row that
    names the wrong layer fails instead of reading another table.
    """
    if layer is not None and layer in LAYER_TABLES and name not in LAYER_TABLES[layer]:
        raise ValueError(f"table {name!r} is not in layer {layer!r}")
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables below one base folder.

    ``tables.txn_base`` returns a fresh scan each time, so callers can prune
    and filter independently.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def exists(self, name: str) -> bool:
        from wagewise.sources import fs

        return fs.exists(self.spark, table_path(self.base_dir, name))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table in parallel ranges of ``partition_column``.

    Without a partition column the read runs as a single task, which is only
    acceptable for control tables.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=props)
