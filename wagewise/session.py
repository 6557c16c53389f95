"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job in the package relies on: ANSI semantics, UTC wall
# clock for TIMESTAMP_NTZ rendering, and adaptive execution so that shuffle
# partition counts and join strategies follow the real data sizes.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # merge small shuffle partitions up to the advisory size instead of
    # keeping one per core, so small stages do not spawn many tiny tasks
    # and files, while large shuffles still split into many partitions
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(app_name: str = "wagewise", master: str | None = None,
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a SparkSession with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_for(spark: SparkSession, rows: int, each: int = 200_000) -> SparkSession:
    """A session like ``spark`` whose shuffles suit tables of ``rows`` rows.

    A shuffle has a task for every ``each`` rows at least, and adaptive execution merges
    them up to 16 MB only. So a task's share, and the memory for it, stay as they are when tables grow.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // each + 1)
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    return session


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below this folder, so every
    executor sees the same files. On a cluster the setting must be present.
    Only a local-mode session without the setting (a developer machine or a
    test) gets a private temporary folder, which is also registered as the
    session's checkpoint folder.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_DIRS:
        return _LOCAL_DIRS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder")
    import tempfile

    path = tempfile.mkdtemp(prefix="wagewise-")
    sc.setCheckpointDir(path)
    _LOCAL_DIRS[app] = path
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one execution of job ``name`` below the shared folder."""
    import uuid

    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
