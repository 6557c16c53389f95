"""Binary files written and read by tasks, in any file system that both Hadoop and Arrow know."""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

#: Hadoop's names of file systems that Arrow calls otherwise.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "gs": "gs", "hdfs": "hdfs", "file": "file"}


def arrow_uri(uri: str) -> str:
    """The same place as Arrow names it."""
    scheme, _, path = uri.partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{path if path.startswith('//') else '//' + path}"


def shared(spark: SparkSession, folder: str) -> str:
    """Full URI of a folder for tasks to open.

    A path without a scheme lies in the cluster's default file system, as it
    does for Spark; a task would look for it on its own disk.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return arrow_uri(system.makeQualified(path).toString())


def create(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """Open a new file in ``folder``, a URI, under a name of its own.

    A task that is tried again writes another file; only the files that
    finished tasks report are ever read.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)


def read(uri: str) -> BinaryIO:
    """Open a file for sequential reading."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_stream(path, compression=None)
