"""Small file-system checks through Hadoop's FileSystem API.

Using the session's Hadoop configuration means the same code works for a
local folder, HDFS or an object store named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str, existing: str = "keep") -> None:
    """Create a small file that readers see whole: write, then rename.

    ``existing`` says what happens to a file that is there already: ``keep``
    it, as markers want, ``replace`` it, or raise an ``error``.
    """
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p) and existing == "replace":
        fs.delete(p, False)
    if fs.exists(p) or not fs.rename(tmp, p):
        fs.delete(tmp, False)
        if existing != "keep":
            raise FileExistsError(path)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(data)
