"""Table sinks: typed creation, appends that align columns, views, snapshots, versions."""

import pytest
from pyspark.sql import types as T

from tests.conftest import rows_of
from wagewise.sources import sinks

LOG_SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("note", T.StringType())])


def test_create_append_and_view(spark, tmp_path):
    path = str(tmp_path / "dag_log")
    sinks.create_table(spark, path, LOG_SCHEMA)
    with pytest.raises(FileExistsError):
        sinks.create_table(spark, path, LOG_SCHEMA)
    sinks.append_rows(spark.createDataFrame([(1, "load")], "id int, name string"), path, LOG_SCHEMA)
    sinks.append_rows(spark.createDataFrame([("score", 2, "x")], "name string, id int, note string"), path, LOG_SCHEMA)
    got = spark.read.parquet(path)
    assert got.schema == LOG_SCHEMA
    assert rows_of(got) == [(1, "load", None), (2, "score", "x")]
    sinks.stage_view(got, "dag_log_view")
    assert spark.sql("SELECT count(*) AS n FROM dag_log_view").collect()[0].n == 2


def test_snapshot_replaces_and_counts(spark, tmp_path):
    src = str(tmp_path / "t")
    spark.createDataFrame([(1, "a", None), (1, "a", None)], LOG_SCHEMA).write.parquet(src)
    name, n = sinks.snapshot_table(spark, src, str(tmp_path / "bk"), "t", "20250101")
    assert (name, n) == ("t_20250101", 2)
    name, n = sinks.snapshot_table(spark, src, str(tmp_path / "bk"), "t", "20250101")
    assert n == 2 and spark.read.parquet(str(tmp_path / "bk" / name)).count() == 2
