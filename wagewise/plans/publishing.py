"""Publishing a scoring run: release flag, archive, layers, backups, release records.

Spark has no transaction across tables, so publishing is a sequence of
idempotent steps whose effects only become visible through small marker
files written last:

* the archive of run N is a folder per table plus a ``_COMPLETE`` marker;
* a *layer* (``app``, ``previous``) is a pointer record naming one archived
  run; switching a layer writes one new record, so readers see either the
  old or the new run, never a mix;
* the release record of run N is written after the run is archived and the
  layers point at it;
* the release flags table is kept as immutable versions.

A retry after a stop at any step finds completed steps and skips them.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagewise.operators.versions import latest_version, version_path
from wagewise.sources import fs
from wagewise.sources.sinks import is_complete, snapshot_table

ARCHIVED_TABLES = ("salary_metrics", "score_fact", "credit_score")
APP_TABLES = ("credit_score",)

ARCHIVE_SCHEMA = "table_name string, run_seq int, row_count bigint"
BACKUP_SCHEMA = "table_name string, backup_name string, row_count bigint"
SIGNAL_SCHEMA = "id int, module string, task string, flag int"


class Layout:
    """Folders of the publishing state below one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def archive(self, run_seq: int) -> str:
        return f"{self.root}/archive/run_seq={run_seq}"

    def archived_table(self, run_seq: int, table: str) -> str:
        return f"{self.archive(run_seq)}/{table}"

    def pointers(self, layer: str) -> str:
        return f"{self.root}/layers/{layer}"

    def releases(self) -> str:
        return f"{self.root}/releases"

    def signals(self) -> str:
        return f"{self.root}/signals"

    def backups(self) -> str:
        return f"{self.root}/backups"

    def cleared(self, run_seq: int) -> str:
        """Record that the flag which released ``run_seq`` was cleared."""
        return f"{self.root}/cleared/run_seq={run_seq}"


# --- release flags --------------------------------------------------------------

def current_signals(spark: SparkSession, layout: Layout, initial: DataFrame) -> DataFrame:
    """The latest version of the flags table, or ``initial`` before any change."""
    v = latest_version(spark, layout.signals(), key="version")
    if v is None:
        return initial.select("id", "module", "task", "flag")
    return spark.read.parquet(version_path(layout.signals(), v, "version"))


def read_signal(signals: DataFrame, module: str, task: str) -> bool:
    """True when the (module, task) flag is 1; text matches exactly, case included."""
    hit = (signals.where((F.col("module") == module) & (F.col("task") == task) & (F.col("flag") == 1))
           .limit(1).collect())
    return bool(hit)


def set_signal(spark: SparkSession, layout: Layout, initial: DataFrame, module: str, task: str,
               value: int) -> None:
    """Write a new flags version with the (module, task) rows set to ``value``."""
    cur = current_signals(spark, layout, initial)
    match = (F.col("module") == module) & (F.col("task") == task)
    new = cur.withColumn("flag", F.when(match, F.lit(value)).otherwise(F.col("flag")))
    v = latest_version(spark, layout.signals(), key="version") or 0
    # the new version is materialised before it becomes visible; its input
    # is the previous version, never the folder being written
    new.coalesce(1).write.mode("overwrite").parquet(version_path(layout.signals(), v + 1, "version"))


def reset_signal(spark: SparkSession, layout: Layout, initial: DataFrame, module: str, task: str) -> None:
    """Clear the (module, task) flag."""
    set_signal(spark, layout, initial, module, task, 0)


def clear_release(spark: SparkSession, layout: Layout, initial: DataFrame, run_seq: int, module: str,
                  task: str) -> None:
    """Clear the flag that released ``run_seq``, once: a later run's flag is left alone."""
    if not fs.exists(spark, layout.cleared(run_seq)):
        reset_signal(spark, layout, initial, module, task)
        fs.write_text(spark, layout.cleared(run_seq), "1")


def wait_for_release(spark: SparkSession, layout: Layout, initial: DataFrame, module: str, task: str,
                     timeout_s: float = 300, poll_s: float = 10) -> bool:
    """Poll the flag until it is set or ``timeout_s`` passes; True when released."""
    deadline = time.monotonic() + timeout_s
    while True:
        if read_signal(current_signals(spark, layout, initial), module, task):
            return True
        if time.monotonic() >= deadline:
            return False
        time.sleep(poll_s)


# --- archive and layers ---------------------------------------------------------------

def archive_run(spark: SparkSession, tables, run_seq: int, layout: Layout) -> DataFrame:
    """Copy run ``run_seq`` of the stage tables to its immutable archive.

    Each table is written once; the ``_COMPLETE`` marker follows the last
    one. Calling again for an archived run rewrites nothing.
    """
    marker = f"{layout.archive(run_seq)}/_COMPLETE"
    if not fs.exists(spark, marker):
        for t in ARCHIVED_TABLES:
            path = layout.archived_table(run_seq, t)
            if not is_complete(spark, path):
                tables.get(t).where(F.col("run_seq") == run_seq).write.mode("overwrite").parquet(path)
        fs.write_text(spark, marker, json.dumps({"run_seq": run_seq}))
    counts = [(t, run_seq, spark.read.parquet(layout.archived_table(run_seq, t)).count())
              for t in ARCHIVED_TABLES]
    return spark.createDataFrame(counts, ARCHIVE_SCHEMA)


def point_layer(spark: SparkSession, layout: Layout, layer: str, run_seq: int | None) -> None:
    """Switch ``layer`` to archived run ``run_seq`` with one new pointer record."""
    names = sorted(n for n in fs.list_names(spark, layout.pointers(layer)) if n.endswith(".json"))
    seq = int(names[-1].split(".")[0]) + 1 if names else 1
    fs.write_text(spark, f"{layout.pointers(layer)}/{seq:010d}.json", json.dumps({"run_seq": run_seq}))


def layer_run(spark: SparkSession, layout: Layout, layer: str) -> int | None:
    """The archived run a layer points at, or None."""
    names = sorted(n for n in fs.list_names(spark, layout.pointers(layer)) if n.endswith(".json"))
    if not names:
        return None
    return json.loads(fs.read_text(spark, f"{layout.pointers(layer)}/{names[-1]}"))["run_seq"]


def read_layer(spark: SparkSession, layout: Layout, layer: str, table: str, schema: T.StructType) -> DataFrame:
    """Rows of ``table`` in ``layer`` (empty when the layer points nowhere)."""
    run = layer_run(spark, layout, layer)
    if run is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(layout.archived_table(run, table))


def released_runs(spark: SparkSession, layout: Layout) -> list[int]:
    names = fs.list_names(spark, layout.releases())
    return sorted(int(n.split("=")[1].split(".")[0]) for n in names if n.startswith("run_seq="))


def write_release(spark: SparkSession, layout: Layout, run_seq: int, run_ts: dt.datetime) -> None:
    """The release record of a run: the last step of publishing it."""
    fs.write_text(spark, f"{layout.releases()}/run_seq={run_seq}.json",
                  json.dumps({"run_seq": run_seq, "run_ts": run_ts.isoformat(sep=" ")}))


def retain_previous(spark: SparkSession, layout: Layout, run_seq: int) -> int | None:
    """Point ``previous`` at the highest released run below ``run_seq``."""
    earlier = [r for r in released_runs(spark, layout) if r < run_seq]
    prev = earlier[-1] if earlier else None
    if layer_run(spark, layout, "previous") != prev or prev is None:
        point_layer(spark, layout, "previous", prev)
    return prev


def publish_run(spark: SparkSession, tables, run_seq: int, run_ts: dt.datetime, layout: Layout) -> None:
    """Archive, repoint previous and app, then write the release record."""
    archive_run(spark, tables, run_seq, layout)
    if run_seq in released_runs(spark, layout):
        return
    retain_previous(spark, layout, run_seq)
    point_layer(spark, layout, "app", run_seq)
    write_release(spark, layout, run_seq, run_ts)


def publish_scores(spark: SparkSession, tables, run_seq: int, run_ts: dt.datetime, layout: Layout,
                   module: str = "scoring", task: str = "publish", clear_flag: bool = True) -> bool:
    """Publish a run if its release flag is set; True when it was published.

    With the flag unset nothing is written. After publishing, the flag is
    cleared (unless the caller clears it later), so a rerun changes nothing.
    That also holds when a published run is released again: the flag that
    this call acted on never stays to release a later run.
    """
    initial = tables.check_signal
    if not read_signal(current_signals(spark, layout, initial), module, task):
        return False
    publish_run(spark, tables, run_seq, run_ts, layout)
    if clear_flag:
        reset_signal(spark, layout, initial, module, task)
        fs.write_text(spark, layout.cleared(run_seq), "1")
    return True


def backup_layer(spark: SparkSession, layout: Layout, layer: str, as_of: dt.date,
                 run_seq: int | None = None) -> DataFrame:
    """Copy every table of ``layer`` to ``<table>_<yyyymmdd>``; report rows copied.

    ``run_seq`` pins the run being backed up (default: the layer's current
    run), so a catch-up after a restart copies what the layer held then.
    """
    run = run_seq if run_seq is not None else layer_run(spark, layout, layer)
    rows = []
    if run is not None:
        stamp = as_of.strftime("%Y%m%d")
        for t in APP_TABLES:
            name, n = snapshot_table(spark, layout.archived_table(run, t), layout.backups(), t, stamp)
            rows.append((t, name, n))
    return spark.createDataFrame(rows, BACKUP_SCHEMA)


def read_backup(spark: SparkSession, layout: Layout, backup_name: str) -> DataFrame:
    return spark.read.parquet(f"{layout.backups()}/{backup_name}")


def daily_publish(spark: SparkSession, tables, run, layout: Layout, history_dir: str,
                  module: str = "scoring", task: str = "publish", timeout_s: float = 300,
                  poll_s: float = 10) -> bool:
    """The daily publishing job for one run.

    Waits for the release flag, publishes the run, backs up the app layer
    under the run date, folds the run into the score history and clears
    the flag. Before that, any run already released but not yet backed up,
    folded or cleared of its flag (a stop mid-way) is caught up in run order,
    so no run is folded twice, none is skipped, and none is published on the
    flag of an earlier one.
    """
    from wagewise.plans import score_history as sh

    catch_up(spark, tables, layout, history_dir, module, task)
    initial = tables.check_signal
    if run.run_seq not in released_runs(spark, layout):
        if not wait_for_release(spark, layout, initial, module, task, timeout_s, poll_s):
            return False
        publish_run(spark, tables, run.run_seq, run.run_ts, layout)
    _backup_once(spark, layout, run.run_seq, run.run_ts.date())
    sh.apply_score_run(spark, tables.credit_score, run, history_dir)
    clear_release(spark, layout, initial, run.run_seq, module, task)
    return True


def _backup_once(spark: SparkSession, layout: Layout, run_seq: int, day: dt.date) -> None:
    marker = f"{layout.backups()}/_done/run_seq={run_seq}"
    if not fs.exists(spark, marker):
        backup_layer(spark, layout, "app", day, run_seq)
        fs.write_text(spark, marker, "1")


def catch_up(spark: SparkSession, tables, layout: Layout, history_dir: str, module: str = "scoring",
             task: str = "publish") -> None:
    """Finish released runs whose backup, history step or flag reset did not complete."""
    from wagewise.operators.versions import complete_versions
    from wagewise.plans import score_history as sh

    folded = set(complete_versions(spark, sh.history_root(history_dir)))
    for r in released_runs(spark, layout):
        rec = json.loads(fs.read_text(spark, f"{layout.releases()}/run_seq={r}.json"))
        ts = dt.datetime.fromisoformat(rec["run_ts"])
        _backup_once(spark, layout, r, ts.date())
        if r not in folded:
            from wagewise.config import RunSpec

            sh.apply_score_run(spark, tables.credit_score, RunSpec(r, ts, None, None), history_dir)
        clear_release(spark, layout, tables.check_signal, r, module, task)
